"""Text quality from a sparse ensemble of rules.

Small decision trees are grown over simple statistics of labelled texts.
Every path from a root is a rule: a conjunction of bounds on statistics.  A
logistic regression with a lasso penalty keeps the few rules that matter, and
the kept rules become one Spark column expression, so scoring a corpus runs
no model code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import id_remainder, other_columns, read, written

#: Labelled texts the rules are learned from, chosen by a hash of the id.
TRAINING_TEXTS = 10_000
TREES = 12
DEPTH = 3
LASSO = 0.002


def statistics(text: Column) -> dict[str, Column]:
    """Measures of a text that do not depend on its language.

    All are defined for null and empty texts, which count as no characters.
    """
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    tokens = F.split(text, r"\s+")
    def left(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(text, pattern, "")) / chars
    return {
        "log_chars": F.log1p(F.char_length(text).cast("double")),
        "spaces": F.regexp_count(text, F.lit(r"\s")) / chars,
        "capitals": F.lit(1.0) - left(r"\p{Lu}+"),
        "letters": F.lit(1.0) - left(r"\p{L}+"),
        "symbols": F.lit(1.0) - left(r"[^\p{L}\p{N}\s.,;:'()-]+"),
        "lines": F.regexp_count(text, F.lit("\n")) / chars,
        "distinct_words": F.transform(F.array(tokens), lambda t: F.size(F.array_distinct(t)) / F.size(t))[0],
    }


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics, as (name, is_upper, value), and their weight."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, statistic: Callable[[str], Column] = F.col) -> Column:
        return reduce(lambda a, b: a & b, [statistic(n) <= v if upper else statistic(n) > v for n, upper, v in self.bounds])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and a constant; without rules every text scores alike."""

    constant: float = 0.0
    rules: list[Rule] = field(default_factory=list)

    def score(self, text: Column) -> Column:
        """How likely a text has label 1, from 0 to 1."""
        def weighed(measured: Column) -> Column:
            held = [F.when(r.holds(measured.getField), r.weight).otherwise(0.0) for r in self.rules]
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(lambda a, b: a + b, held, F.lit(self.constant))))

        # The outer transform measures a text once rather than for every rule.
        return F.transform(F.array(F.struct(*[c.alias(n) for n, c in statistics(text).items()])), weighed)[0]


def _paths(node, names: list[str], bounds: tuple = ()) -> set[tuple]:
    """The conditions that lead to each node of a tree below its root."""
    found = {bounds} if bounds else set()
    if node.getClass().getSimpleName() == "InternalNode":
        name, value = names[node.split().featureIndex()], node.split().threshold()
        found |= _paths(node.leftChild(), names, (*bounds, (name, True, value)))
        found |= _paths(node.rightChild(), names, (*bounds, (name, False, value)))
    return found


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> RuleEnsemble:
    """Learn from rows with a text and a label of 0 or 1.

    Other labels teach nothing.  With one label only, or none, the result has
    no rules: it scores 1, 0 or 0.5 for every text (as nearly as a finite
    constant gives).
    """
    names = list(statistics(F.lit("")))
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("double").alias("label"), *[c.cast("double").alias(n) for n, c in statistics(F.col(text_col)).items()])
    rows = written(rows, "quality-training")
    seen = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        return RuleEnsemble({0.0: -20.0, 1.0: 20.0}[seen.pop()] if seen else 0.0)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("label", "features", *names)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="onethird", subsamplingRate=0.7).fit(vectors)
    paths = sorted(set().union(*(_paths(tree._call_java("rootNode"), names) for tree in forest.trees)))
    if not paths:
        return RuleEnsemble()
    held = vectors.select("label", *[Rule(p).holds().cast("double").alias(f"r{i}") for i, p in enumerate(paths)])
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(paths))], outputCol="held").transform(held)
    fitted = LogisticRegression(featuresCol="held", elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(held.select("label", "held"))
    weights = fitted.coefficients.toArray()
    return RuleEnsemble(float(fitted.intercept), [Rule(p, float(w)) for p, w in zip(paths, weights) if w])


def score(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Columns of ``docs`` with these names are replaced.
    """
    scored = docs.select(*other_columns(docs, "score", "predicted"), model.score(F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read(spark, data_dir, "labels", "doc_id", "quality").where(id_remainder(F.col("doc_id"), 3) != 1)
    chosen = labels.where("quality is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_TEXTS)
    return read(spark, data_dir, "documents", "doc_id", "text").join(chosen, "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    A third of the documents, chosen by a checksum of their ids, is held out
    of the training.
    """
    model = train(_training_rows(spark, data_dir))
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the texts predicted to be of low quality."""
    return docs.where(train(_training_rows(spark, data_dir)).score(F.col("text")) >= 0.5)
