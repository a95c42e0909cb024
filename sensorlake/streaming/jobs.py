"""Streaming versions of the incremental jobs.

* :func:`first_arrivals` - pass on each raw reading key only the first time
  it arrives.
* :func:`latest_per_series` - the newest clean reading of every series.
* :func:`hourly_means` - hourly means per series with a lateness watermark.
* :func:`landed_to_facts` - clean each micro-batch and merge it into the
  fact table with the warehouse's first-write-wins rules.

Each function runs the stream over what has landed (``availableNow``) and
returns the sink's contents; called again with the same checkpoint it
resumes with the files that landed since.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.functions import ntz_to_epoch_micros
from sensorlake.operators import type_readings
from sensorlake.operators.cleaning import RAW_COLUMNS, clean_readings_to_load
from sensorlake.operators.dedup import RAW_KEY
from sensorlake.streaming.tables import BatchTable, SeenKeys, VersionedTable
from sensorlake.warehouse import Warehouse, append_new_facts

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed reading files as a stream, with the fixed raw schema."""
    reader = spark.readStream.schema(schemas.LANDED_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def _stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that the checkpoint keeps over restarts.

    Epochs start at 0 again with every new checkpoint; the id tells streams
    into one sink apart.
    """
    metadata = spark.read.text(f"{checkpoint_dir}/metadata").first()[0]
    return json.loads(metadata)["id"].replace("-", "")


def _batch_tag(spark: SparkSession, checkpoint_dir: str, epoch: int) -> str:
    """Name of a micro-batch: its stream's id and the epoch."""
    return f"{_stream_id(spark, checkpoint_dir)}e{epoch}"


def first_arrivals(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each raw key's first-arrived row (lowest ``ingest_seq``), emitted once.

    Files must land in ``ingest_seq`` order.  The keys passed on so far are kept
    beside the checkpoint, by the month they name, so a micro-batch reads only
    the keys of its own months and never the sink.  Each stream remembers its
    own keys: two streams into one sink may both pass on a key that both receive.
    """
    sink = BatchTable(spark, out_dir, schemas.LANDED_READINGS)
    seen = SeenKeys(spark, f"{checkpoint_dir}/seen_keys", schemas.LANDED_READINGS, RAW_KEY, "date_time")

    def process(batch: DataFrame, epoch: int) -> None:
        tag = _batch_tag(spark, checkpoint_dir, epoch)
        if not sink.has_batch(tag):
            sink.append(seen.first_unseen(batch, "ingest_seq"), tag)
        # A stop between the two writes leaves the keys to the retry.
        seen.add(sink.read_batch(tag), epoch)

    _run(read_landing(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(process), checkpoint_dir)
    return sink.read()


def latest_per_series(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Newest clean reading per (station_id, parameter); ties go to the later arrival.

    Rows are cleaned one by one (no dedup).  A streaming aggregation keeps
    the maximum of ``(date_time, ingest_seq, value)`` per series in the state
    store; each micro-batch's updated series are merged into the view.
    """
    view = VersionedTable(spark, out_dir, LATEST_SCHEMA)
    clean = type_readings(read_landing(spark, landing_dir, max_files_per_trigger))
    latest = clean.groupBy("station_id", "parameter").agg(
        F.max(F.struct("date_time", "ingest_seq", "value")).alias("m")
    )

    def process(batch: DataFrame, epoch: int) -> None:
        tag = _batch_tag(spark, checkpoint_dir, epoch)
        if view.has_batch(tag):
            return
        updates = batch.select(
            "station_id", "parameter", "m.date_time", "m.value", "m.ingest_seq"
        )
        # Another stream may already have stored a newer reading of a series.
        newest = view.read().unionByName(updates).groupBy("station_id", "parameter").agg(
            F.max(F.struct("date_time", "ingest_seq", "value")).alias("m")
        )
        view.replace(newest.select("station_id", "parameter", "m.*"), tag)

    _run(latest.writeStream.outputMode("update").foreachBatch(process), checkpoint_dir)
    return view.read()


def hourly_means(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "6 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly count and mean of clean values per series, with a lateness watermark.

    The wall-clock reading time is read as UTC.  A window is written once the
    watermark passes it; readings landing after their window was closed are
    dropped.  The file sink makes the output exactly-once.
    """
    clean = type_readings(read_landing(spark, landing_dir, max_files_per_trigger))
    timed = clean.where(~F.abs("value").eqNullSafe(F.lit(float("inf")))).withColumn(
        "event_time", F.timestamp_micros(ntz_to_epoch_micros("date_time"))
    )
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy("station_id", "parameter", F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_value"))
        .select(
            "station_id",
            "parameter",
            F.col("w.start").alias("hour_start"),
            F.col("w.end").alias("hour_end"),
            "readings",
            "mean_value",
        )
    )
    _run(hourly.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint_dir)
    return spark.read.parquet(out_dir)


def landed_to_facts(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean each micro-batch (lenient, every clean row) and merge it into the fact table.

    First write wins across batches and against the stored facts; ids
    continue from the largest stored id.  A batch is written as a fact
    batch tagged with its stream and epoch, so a retried epoch is not applied twice.
    """
    warehouse.init()

    def process(batch: DataFrame, epoch: int) -> None:
        tag = (_stream_id(spark, checkpoint_dir), epoch)
        if not warehouse.has_batch(tag):
            append_new_facts(warehouse, clean_readings_to_load(batch), tag)

    # A micro-batch reads every column of its stream.
    landed = read_landing(spark, landing_dir, max_files_per_trigger).select(*RAW_COLUMNS)
    _run(landed.writeStream.foreachBatch(process), checkpoint_dir)
    return warehouse.read_facts()
