"""Parquet star schema with atomic visibility, on any Hadoop file system.

Parquet tables have no transactions, so visibility is decided by commit
markers:

* ``stations`` is rewritten as a whole on each upsert into a new version
  folder ``stations/v00000N``; readers take the newest version holding a
  ``_COMMITTED`` marker.  A job never overwrites a folder it reads.
* ``measurements`` is stored by month, the first seven characters of
  ``date_time``: each write is a new batch folder with one sub-folder per
  month.  ``measurements/_versions`` holds one small file per version of the
  table, which names the month folders that belong to it.  Publishing the
  next version is the only step that readers notice, so they see all of an
  append, a merge or a compaction, or none of it.  A write that stops
  earlier leaves folders that no version names.

There may be any number of readers but one writer at a time; a second one
fails when it publishes.  Folders of earlier versions stay for the readers
that still use them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.warehouse.fs import Folders

#: Spark's folder name for rows without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """The ``stations`` dimension and ``measurements`` fact table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folders = Folders(spark, self.root)

    @property
    def stations_dir(self) -> str:
        return f"{self.root}/stations"

    @property
    def measurements_dir(self) -> str:
        return f"{self.root}/measurements"

    @property
    def replaced_dir(self) -> str:
        return f"{self.root}/replaced_values"

    # -- creation ------------------------------------------------------------
    def exists(self) -> bool:
        return bool(self._station_versions()) and self.folders.exists(self.measurements_dir)

    def init(self) -> bool:
        """Create both tables empty when absent; existing tables are left untouched.

        Returns True when anything was created.
        """
        created = False
        if not self._station_versions():
            self._write_station_version(self.spark.createDataFrame([], schemas.STATIONS))
            created = True
        if not self.folders.exists(self.measurements_dir):
            self.folders.mkdirs(self.measurements_dir)
            created = True
        return created

    # -- dimension -----------------------------------------------------------
    def _station_versions(self) -> list[str]:
        return [
            v
            for v in self.folders.children(self.stations_dir)
            if v.startswith("v") and self.folders.committed(f"{self.stations_dir}/{v}")
        ]

    def _write_station_version(self, df: DataFrame) -> str:
        versions = self.folders.children(self.stations_dir)
        number = 1 + max((_number(v) for v in versions), default=0)
        path = f"{self.stations_dir}/v{number:09d}"
        df.select(*schemas.STATIONS.fieldNames()).write.mode("errorifexists").parquet(path)
        self.folders.mark(path)
        return path

    def read_stations(self) -> DataFrame:
        versions = self._station_versions()
        if not versions:
            raise FileNotFoundError(f"no committed stations table under {self.root}")
        return self.spark.read.schema(schemas.STATIONS).parquet(f"{self.stations_dir}/{versions[-1]}")

    def replace_stations(self, df: DataFrame) -> str:
        """Write the whole dimension as a new version (never over the one being read)."""
        return self._write_station_version(df)

    # -- facts ---------------------------------------------------------------
    @property
    def _versions_dir(self) -> str:
        return f"{self.measurements_dir}/_versions"

    def version(self) -> dict:
        """The newest version of the fact table: its folders, largest id and writers' last batches."""
        names = self.folders.files(self._versions_dir)
        if not names:
            return {"number": 0, "folders": [], "max_id": 0, "writers": {}}
        return json.loads(self.folders.read_text(f"{self._versions_dir}/{names[-1]}"))

    def publish(self, version: dict) -> None:
        """Make ``version``, the changed newest one, the newest."""
        version["number"] += 1
        self.folders.publish(f"{self._versions_dir}/v{version['number']:09d}", json.dumps(version))

    def attach_facts(self, path: str) -> None:
        """Use an existing fact table at ``path`` in place, without copying it.

        It isn't stored by month, so loads find its rows by their time range
        only.  The attached files are never written to.
        """
        self.init()
        version = self.version()
        largest = self.spark.read.schema(schemas.MEASUREMENTS).parquet(path).agg(F.max("id")).first()[0] or 0
        version["folders"].append({"path": path, "month": None})
        version["max_id"] = max(version["max_id"], largest)
        self.publish(version)

    def max_fact_id(self) -> int:
        """Largest stored id, 0 when the table is empty; noted in the version, so no fact is read."""
        return self.version()["max_id"]

    def has_batch(self, tag: tuple[str, int]) -> bool:
        """True when the writer ``tag[0]`` has committed its batch ``tag[1]`` or a later one."""
        writer, number = tag
        return self.version()["writers"].get(writer, -1) >= number

    def read_facts(self, months: Sequence[str | None] | None = None) -> DataFrame:
        """The fact table, or the facts of some months, whose folders alone are read."""
        folders = self.version()["folders"]
        by_month = [f["path"] for f in folders if f["month"] is not None and (months is None or f["month"] in map(_folder_value, months))]
        attached = [f["path"] for f in folders if f["month"] is None]
        reader = self.spark.read.schema(schemas.MEASUREMENTS)
        facts = reader.parquet(*by_month) if by_month else self.spark.createDataFrame([], schemas.MEASUREMENTS)
        if not attached:
            return facts
        rest = reader.parquet(*attached)
        if months is not None:
            dated = [m for m in months if m is not None] or [""]
            # The range reaches the Parquet scan, the exact test does not.
            inside = F.col("date_time").between(min(dated), max(dated) + "~") & month_of("date_time").isin(dated)
            rest = rest.where(inside | F.col("date_time").isNull() if None in months else inside)
        return facts.unionByName(rest) if by_month else rest

    def write_folders(self, df: DataFrame, within: str | None = None, files: dict[str | None, float] | None = None) -> list[dict]:
        """Write fact rows as a new batch that no version names yet; returns its month folders.

        ``within`` names a column whose values get folders of their own.
        ``files`` gives the number of files of each month; with 2.5, the third
        file gets half as many rows as the others.
        """
        number = 1 + max((_number(b) for b in self.folders.children(self.measurements_dir)), default=0)
        path = f"{self.measurements_dir}/b{number:09d}"
        levels = [within, "month"] if within else ["month"]
        out = df.select(*schemas.MEASUREMENTS.fieldNames(), *levels[:-1], month_of("date_time").alias("month"))
        if files:
            part, file_no, total = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20), [], 0
            for m, n in files.items():
                file_no.append(F.when(F.col("month").eqNullSafe(F.lit(m)), F.floor(part * n) + total))
                total += max(1, math.ceil(n))
            # One task per file: hashing the months could deal several files to one task.
            out = out.repartitionById(total, F.coalesce(*file_no).cast("int")).sortWithinPartitions("month", "station_id", "parameter", "date_time")
        else:
            # Few files per month, however many tasks made the rows; large months are split.
            out = out.hint("rebalance", *levels)
        out.write.mode("errorifexists").partitionBy(*levels).parquet(path)
        above = [f"{path}/{d}" for d in self.folders.children(path)] if within else [path]
        return [{"path": f"{a}/{m}", "month": unquote(m.split("=", 1)[1])} for a in above for m in self.folders.children(a)]

    def write_batch(
        self,
        df: DataFrame,
        commit: bool = True,
        partition_by: str | None = None,
        tag: tuple[str, int] | None = None,
        max_id: int | None = None,
    ) -> DataFrame:
        """Append fact rows as a new batch, visible once committed; returns them as stored.

        With ``partition_by`` the rows of each value are an append of their own,
        in ascending order.  ``tag`` (writer, number) lets a retried writer tell
        that its batch is committed.  ``max_id``, when the caller knows it, saves
        reading the batch back.
        """
        folders = self.write_folders(df, partition_by)
        stored = self.spark.createDataFrame([], schemas.MEASUREMENTS)
        if folders:
            stored = self.spark.read.schema(schemas.MEASUREMENTS).parquet(*[f["path"] for f in folders])
        if not commit:
            return stored
        if max_id is None:
            max_id = stored.agg(F.max("id")).first()[0] or 0
        appends: dict[str, list[dict]] = {}
        for f in folders:
            appends.setdefault(f["path"].rsplit("/", 2)[1] if partition_by else "", []).append(f)
        version = self.version()
        for _, added in sorted(appends.items()) or [("", [])]:
            version["folders"] += added
            version["max_id"] = max(version["max_id"], max_id)
            if tag:
                version["writers"][tag[0]] = tag[1]
            self.publish(version)
        return stored

    def write_replaced(self, df: DataFrame) -> str:
        """Write values that a merge replaced; returns the folder for the version to name."""
        number = 1 + max((_number(b) for b in self.folders.children(self.replaced_dir)), default=0)
        path = f"{self.replaced_dir}/b{number:09d}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read_replaced(self) -> DataFrame:
        """Every value that a merge replaced, with the fact it belonged to and the new value."""
        paths = self.version().get("replaced", [])
        return self.spark.read.schema(schemas.REPLACED_VALUES).parquet(*paths) if paths else self.spark.createDataFrame([], schemas.REPLACED_VALUES)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written beside the tables and read back, for steps that use it several times."""
        path = f"{self.root}/_staged/{name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def seed(self, stations: DataFrame, facts: DataFrame | str) -> None:
        """Fill a fresh warehouse with existing tables.

        The dimension is copied as the first version; the facts are copied as
        the first batch, or attached in place when given as a path.
        """
        self.init()
        self.replace_stations(stations)
        if isinstance(facts, str):
            self.attach_facts(facts)
        else:
            self.write_batch(facts)


def month_of(date_time: str) -> Column:
    """The month (``YYYY-MM``) under which a fact is stored."""
    return F.substring(date_time, 1, 7)


def _folder_value(month: str | None) -> str:
    return month or NO_VALUE


def _number(name: str) -> int:
    digits = name[1:].split("-")[0]
    return int(digits) if digits.isdigit() else 0
