"""Changing stored facts: corrections, and merging small files.

Both write new month folders and then publish a version of the fact table that
names them instead of the old ones, so readers see the table before or after
the change, and an interrupted run leaves it as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import format_stored_time
from sensorlake.operators.ranking import dense_positions_counted
from sensorlake.warehouse.load import FACT_KEY
from sensorlake.warehouse.store import Warehouse, month_of

SMALL_FILE = 64 * 1024 * 1024


@dataclass
class MergeResult:
    inserted: int
    replaced: DataFrame


def merge_corrections(warehouse: Warehouse, clean: DataFrame) -> MergeResult:
    """Bring the stored facts up to date with clean readings: the last arrival per stored key wins.

    Facts whose value changes keep their id; the old value goes to the history
    of replaced values, which is published together with the facts.  Other
    readings are inserted with ids from the greatest one on, by station,
    parameter and newest time.  Only months with a changed fact are rewritten.
    Merging the same readings again changes nothing.
    """
    warehouse.init()
    if any(f["month"] is None for f in warehouse.version()["folders"]):
        compact_facts(warehouse)
    version = warehouse.version()
    stored_time = format_stored_time("date_time").alias("date_time")
    latest = clean.groupBy("station_id", "parameter", stored_time).agg(F.max_by("value", "ingest_seq").alias("new_value"))
    # Used twice: for its months and for the merge.
    latest = warehouse.stage(latest, "latest")
    months = [r[0] for r in latest.select(month_of("date_time")).distinct().collect()]
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")) for c in FACT_KEY]
    merged = latest.alias("l").join(warehouse.read_facts(months).alias("s"), same[0] & same[1] & same[2], "full").select(
        "id", *[F.coalesce(f"l.{c}", f"s.{c}").alias(c) for c in FACT_KEY], "value", "new_value",
        (F.col("id").isNotNull() & F.col("new_value").isNotNull() & ~F.col("value").eqNullSafe(F.col("new_value"))).alias("changed"),
    )
    merged = warehouse.stage(merged, "merged")

    order = [F.col("station_id").asc(), F.col("parameter").asc(), F.col("date_time").desc()]
    new = merged.where("id is null").drop("id").withColumn("value", F.col("new_value"))
    new, inserted = dense_positions_counted(new, order, name="id", start=version["max_id"] + 1)
    rewritten = [r[0] for r in merged.where("changed").select(month_of("date_time")).distinct().collect()]
    kept = merged.where(F.col("id").isNotNull() & month_of("date_time").isin(rewritten)).withColumn("value", F.coalesce("new_value", "value"))
    replaced = merged.where("changed").select(*schemas.REPLACED_VALUES.fieldNames())
    if not inserted and not rewritten:
        return MergeResult(0, replaced)

    facts = schemas.MEASUREMENTS.fieldNames()
    folders = warehouse.write_folders(kept.select(*facts).unionByName(new.select(*facts)))
    if rewritten:
        version["replaced"] = [*version.get("replaced", []), warehouse.write_replaced(replaced)]
    version["folders"] = [f for f in version["folders"] if f["month"] not in rewritten] + folders
    version["max_id"] += inserted
    warehouse.publish(version)
    return MergeResult(inserted, replaced)


def compact_facts(warehouse: Warehouse, small: int = SMALL_FILE) -> list[str]:
    """Rewrite the months whose facts lie in several files smaller than ``small`` bytes.

    Returns these months.  A table attached from elsewhere is moved into the
    months, too.  A rewritten month has files of a quarter more than the small
    size and one file for the rest, sorted by key, so that no task sorts more
    than one such file, however large the month.
    """
    changed = again = _compact_once(warehouse, small)
    for _ in range(2):
        # Sorted rows may take less room than expected; now their size is known.
        again = again and _compact_once(warehouse, small)
    return changed


def _compact_once(warehouse: Warehouse, small: int) -> list[str]:
    version = warehouse.version()
    paths = [f["path"] for f in version["folders"]]
    if not paths:
        return []
    stored = warehouse.spark.read.schema(schemas.MEASUREMENTS).parquet(*paths)
    # Needs no column of the files, only their sizes and row counts.
    files = stored.groupBy(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).count()
    by_month = files.groupBy(F.regexp_extract("path", "/month=([^/]*)/[^/]*$", 1).alias("folder"))
    sizes = by_month.agg(F.count_if(F.col("size") < small).alias("small"), F.sum("size").alias("size"), F.sum("count").alias("rows")).collect()
    attached = any(f["month"] is None for f in version["folders"])
    crowded = sorted({f["month"] for f in version["folders"] if f["month"]} & {r["folder"] for r in sizes if r["small"] > 1})
    if not crowded and not attached:
        return []
    facts = warehouse.read_facts(None if attached else crowded)
    old = [r for r in sizes if attached or r["folder"] in crowded]
    row_bytes = sum(r["size"] for r in old) / max(1, sum(r["rows"] for r in old))
    counts = facts.groupBy(month_of("date_time").alias("month")).count().collect()
    wanted = {r["month"]: r["count"] * row_bytes / (1.25 * small) for r in counts}
    folders = warehouse.write_folders(facts, files=wanted)
    version["folders"] = [f for f in version["folders"] if not attached and f["month"] not in crowded] + folders
    warehouse.publish(version)
    return sorted(m for m in wanted if m) if attached else crowded
