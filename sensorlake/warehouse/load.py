"""Loading clean readings into the star schema.

Facts: the natural key is ``(station_id, parameter, date_time)`` with the
time written ``YYYY-MM-DD HH:MM:SS`` (fractions cut), compared null-safely.
Offered rows are walked in the stored order - station, parameter (code
point order), time newest first at full precision, then earlier arrival - and
a row is inserted only when its key is neither stored already nor taken by an
earlier offered row.  First write wins and stored rows never change.
Inserted rows are numbered ``max(id) + 1, + 2, ...`` in that order.

The dimension is a type-1 upsert: each loaded station gets the name of its
latest register change, replacing a row with exactly that id.

Scale notes: the key dedup shuffles on the fine key only; of the stored facts,
only the months of the offered rows are read and joined with them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.config import work_root, written
from sensorlake.functions import format_stored_time, normalize_text
from sensorlake.operators.dedup import FACT_HASH, fact_hash
from sensorlake.operators.ranking import dense_positions_counted, stored_order
from sensorlake.warehouse.store import Warehouse, month_of

FACT_KEY = ("station_id", "parameter", "date_time")


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop before its fact batch is committed."""


@dataclass
class LoadResult:
    offered: int
    inserted: int
    inserted_rows: DataFrame
    offered_per_station: DataFrame


def _null_safe(left: str, right: str, cols=FACT_KEY) -> Column:
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def first_per_key(offered: DataFrame, leading: Sequence[Column] = ()) -> DataFrame:
    """Per stored key, the first offered row in the stored order.

    All rows of a key share station and parameter, so the first one is the
    newest full-precision time, then the earlier arrival.  ``leading`` orders
    rows before that (e.g. the landing day of a replay).
    """
    keyed = offered.withColumn("stored_time", format_stored_time("date_time"))
    if FACT_HASH not in offered.columns:
        keyed = keyed.withColumn(FACT_HASH, fact_hash("station_id", "parameter", "stored_time")).repartition(FACT_HASH)
    w = Window.partitionBy(FACT_HASH, "station_id", "parameter", "stored_time").orderBy(
        *leading, F.col("date_time").desc(), F.col("ingest_seq").asc()
    )
    return keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _not_stored(candidates: DataFrame, existing: DataFrame | Warehouse) -> DataFrame:
    if isinstance(existing, Warehouse):
        # One short text per month.
        months = [r[0] for r in candidates.select(month_of("stored_time")).distinct().collect()]
        existing = existing.read_facts(months)
    return candidates.alias("c").join(
        existing.select(*FACT_KEY, fact_hash(*FACT_KEY).alias(FACT_HASH)).alias("e"),
        # The number comes first, so that sorting seldom compares texts.
        (F.col(f"c.{FACT_HASH}") == F.col(f"e.{FACT_HASH}"))
        & _null_safe("c", "e", ("station_id", "parameter"))
        & F.col("c.stored_time").eqNullSafe(F.col("e.date_time")),
        "left_anti",
    )


def insert_new_facts(
    offered: DataFrame,
    existing: DataFrame | Warehouse,
    id_start: int | None = None,
    leading: Sequence[Column] = (),
    carry: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Rows of ``offered`` to insert, with ids; returns ``(rows, count)``.

    ``offered`` holds clean rows (``ingest_seq, station_id, parameter,
    date_time TIMESTAMP_NTZ, value``).  The result has the fact-table columns
    ``id, station_id, parameter, date_time, value`` plus ``ingest_seq`` and
    the ``carry`` columns.  Of an ``existing`` warehouse, only the months of
    the offered rows are read.  ``leading`` sorts before the stored order, both
    for first-write-wins and for numbering.
    """
    # Persisted, not checkpointed: its lineage is deterministic, so a lost
    # block is recomputed to the same rows.  Numbering checkpoints below.
    candidates = first_per_key(offered, leading).persist(StorageLevel.MEMORY_AND_DISK)
    if id_start is None:
        stored = existing.max_fact_id() if isinstance(existing, Warehouse) else existing.agg(F.max("id")).first()[0]
        id_start = (stored or 0) + 1
    # Numbering reads its rows twice, first for their ranges.
    new = written(_not_stored(candidates, existing), "new-facts")
    numbered, n = dense_positions_counted(new, [*leading, *stored_order()], name="id", start=id_start)
    candidates.unpersist()
    rows = numbered.select(
        "id", "station_id", "parameter", F.col("stored_time").alias("date_time"), "value", "ingest_seq", *carry
    )
    return rows, n


def append_new_facts(warehouse: Warehouse, offered: DataFrame, tag: tuple[str, int] | None = None) -> DataFrame:
    """Insert the offered rows whose key is new as one batch; returns the inserted facts."""
    before = warehouse.max_fact_id()
    rows, n = insert_new_facts(offered, warehouse, id_start=before + 1)
    return warehouse.write_batch(rows, tag=tag, max_id=before + n) if n else warehouse.read_facts([])


def stations_for_load(station_ids: DataFrame, station_updates: DataFrame) -> DataFrame:
    """Dimension rows for ``station_ids``: the name of the latest register change.

    A register row applies when its station code, normalised like the fact
    keys (space -> ``_``, lower case), equals the id; no change gives NULL.
    """
    latest = (
        station_updates.select(
            normalize_text("station_id").alias("station_id"), "station_name", "change_seq"
        )
        .groupBy("station_id")
        .agg(F.max_by("station_name", "change_seq").alias("station_name"))
    )
    ids = station_ids.select("station_id").distinct()
    return ids.join(latest, "station_id", "left")


def upsert_stations(dimension: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Type-1 upsert: new rows replace dimension rows with exactly their id."""
    loaded = new_rows.select(F.col("station_id").alias("_loaded"))
    kept = dimension.join(loaded, F.col("station_id").eqNullSafe(F.col("_loaded")), "left_anti")
    return kept.unionByName(new_rows.select("station_id", "station_name"))


def load_star_schema(
    warehouse: Warehouse,
    offered: DataFrame,
    station_updates: DataFrame,
    dimension_stations: DataFrame | None = None,
    stop_before_fact_commit: bool = False,
) -> LoadResult:
    """Upsert the dimension, then append new facts as one committed batch.

    ``dimension_stations`` (column ``station_id``) defaults to the stations
    among the offered rows.  With ``stop_before_fact_commit`` the fact batch
    is written but not committed and :class:`LoadInterrupted` is raised, as a
    crash at that point would leave it; a rerun completes the load.
    """
    warehouse.init()
    # Read several times, also by the caller: kept in the shared folder.
    work_root(offered.sparkSession)
    offered = offered.checkpoint()
    ids = dimension_stations if dimension_stations is not None else offered.select("station_id")
    dim_rows = stations_for_load(ids, station_updates)
    current = warehouse.read_stations()
    warehouse.replace_stations(upsert_stations(current, dim_rows))

    id_start = warehouse.max_fact_id() + 1
    rows, inserted = insert_new_facts(offered, warehouse, id_start=id_start)
    if inserted:
        warehouse.write_batch(rows, commit=not stop_before_fact_commit, max_id=id_start + inserted - 1)
    if stop_before_fact_commit:
        raise LoadInterrupted("stopped before committing the new facts")
    per_station = offered.groupBy("station_id").agg(F.count(F.lit(1)).alias("offered"))
    return LoadResult(offered.count(), inserted, rows, per_station)
