"""Sink tables for streaming jobs, committed per micro-batch."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.warehouse.fs import Folders


class BatchTable:
    """Append-only table: one committed folder per micro-batch.

    Folders are numbered in writing order and carry the batch's tag, so a
    retried batch can tell that it is already stored.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.folders = Folders(spark, self.root)

    def _committed(self) -> list[str]:
        return [c for c in self.folders.children(self.root) if self.folders.committed(f"{self.root}/{c}")]

    def has_batch(self, tag: str) -> bool:
        return any(c.endswith(f"-{tag}") for c in self._committed())

    def append(self, df: DataFrame, tag: str) -> None:
        number = 1 + max((int(c[1:].split("-")[0]) for c in self.folders.children(self.root)), default=0)
        path = f"{self.root}/b{number:012d}-{tag}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)
        self.folders.mark(path)

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{n}" for n in names])

    def read(self) -> DataFrame:
        return self._read(self._committed())

    def read_batch(self, tag: str) -> DataFrame:
        """The rows of one micro-batch."""
        return self._read([c for c in self._committed() if c.endswith(f"-{tag}")])


class VersionedTable(BatchTable):
    """A table rewritten whole per micro-batch; readers take the newest committed version."""

    def replace(self, df: DataFrame, tag: str) -> None:
        self.append(df, tag)

    def read(self) -> DataFrame:
        return self._read(self._committed()[-1:])


class SeenKeys:
    """The keys that one stream has passed on: a folder per micro-batch, split by month.

    Months, the first seven characters of the key's time text, share a bounded
    number of sub-folders, so text that is no time cannot make very many.
    """

    MONTH_FOLDERS = 64

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: Sequence[str], time_col: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), list(key)
        self.schema = StructType([schema[c] for c in key]).add("epoch", "string").add("months", "integer")
        self.months = F.pmod(F.xxhash64(F.substring(time_col, 1, 7)), F.lit(self.MONTH_FOLDERS)).cast("int").alias("months")
        self.folders = Folders(spark, self.root)

    def _committed(self) -> list[str]:
        return [f"{self.root}/{c}" for c in self.folders.children(self.root) if self.folders.committed(f"{self.root}/{c}")]

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Remember the keys of ``rows``, which micro-batch ``epoch`` has passed on; a repeated call changes nothing."""
        start = f"{self.root}/epoch={epoch:012d}-"
        if not any(c.startswith(start) for c in self._committed()):
            # Never the folder of a stopped write.
            path = f"{start}{uuid.uuid4().hex}"
            rows.select(*self.key, self.months).hint("rebalance", "months").write.partitionBy("months").parquet(path)
            self.folders.mark(path)

    def first_unseen(self, batch: DataFrame, order_col: str) -> DataFrame:
        """Per key not seen before, the row of ``batch`` with the lowest ``order_col``."""
        rows = batch.withColumn("_seen", F.lit(False))
        if earlier := self._committed():
            # At most one small number per folder.
            months = [r[0] for r in batch.select(self.months).distinct().collect()]
            seen = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*earlier).where(F.col("months").isin(months))
            rows = rows.unionByName(seen.select(*self.key, F.lit(True).alias("_seen")), allowMissingColumns=True)
        # Dealt out before they are sorted, and sorted by a number first, which is much faster than by texts.
        dealt = rows.repartition(*self.key).withColumn("_hash", F.xxhash64(*self.key))
        w = Window.partitionBy("_hash", *self.key).orderBy(F.col("_seen").desc(), F.col(order_col).asc())
        return dealt.withColumn("_rn", F.row_number().over(w)).where("_rn = 1 and not _seen").select(*batch.columns)
