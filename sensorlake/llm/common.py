"""Helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.config import new_run_dir, table_path

#: Words are separated by the ASCII space and the control white space only.
WORD_BREAK = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: later steps that use the rows several times read the
    files, also after an executor is lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, *added: str) -> list[str]:
    """The columns of ``df`` but for those that columns named ``added`` replace."""
    replaced = {name.lower() for name in added}
    return [c for c in df.columns if c.lower() not in replaced]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The lower-cased words of a text as an array; null and blank give none."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), WORD_BREAK), lambda w: w != "")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``; null ids count as 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with nulls equal to each other; the left keys remain."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])
