"""Replaying the response log as if it had been loaded day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import utc_date
from sensorlake.operators.ranking import dense_positions
from sensorlake.plans.catalog import tracked_measures
from sensorlake.plans.common import seeded_warehouse
from sensorlake.plans.loads import inserted_rows_sql, load_by_day
from sensorlake.plans.sql_common import normalized_sql, parsed_time_sql, response_reason_sql
from sensorlake.sources import classify_responses, read_measure_responses, read_reading_responses


def catalogs_by_day(measure_responses: DataFrame) -> DataFrame:
    """Every catalog a station ever had, with the days from which and until which it was the newest.

    A day ends with its last usable catalog, which holds for the whole day and
    until the day of the station's next one (``until``, null for the last).
    """
    known = classify_responses(measure_responses, schemas.CATALOG_ITEM).where("usable").select(
        F.upper("station_id").alias("station_key"), utc_date("requested_at").alias("since"), "requested_at", "request_id", "items"
    )
    last = Window.partitionBy("station_key", "since").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    ends = known.withColumn("_rn", F.row_number().over(last)).where("_rn = 1")
    return ends.withColumn("until", F.lead("since").over(Window.partitionBy("station_key").orderBy("since"))).drop("_rn")


def rows_by_request_day(measure_responses: DataFrame, reading_responses: DataFrame) -> DataFrame:
    """Raw rows of every usable readings response, numbered in the order of the requests, with their ``_day``.

    Station and parameter come from the catalogs known on that day; later
    catalogs have no say.
    """
    catalogs = catalogs_by_day(measure_responses)
    items = catalogs.select("since", "until", F.col("station_key").alias("station_id"), F.explode("items").alias("item"))
    measures = items.select("since", "until", "station_id", F.col("item")["@id"].alias("measure_id"), F.col("item")["parameter"].alias("parameter"))
    measures = tracked_measures(measures)
    answers = classify_responses(reading_responses, schemas.READING_ITEM).select(
        "measure_id", "requested_at", "request_id", utc_date("requested_at").alias("_day"), F.posexplode("items").alias("reading_pos", "item")
    )
    known = (F.col("since") <= F.col("_day")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))
    rows = answers.join(measures, "measure_id").where(known).select(
        "_day", "requested_at", "request_id", "reading_pos", "station_id", "parameter",
        F.col("item")["dateTime"].alias("date_time"), F.col("item")["value"].cast("string").alias("value"),
    )
    order = [F.col(c).asc() for c in ("requested_at", "request_id", "reading_pos", "station_id", "parameter")]
    return dense_positions(rows, order, name="ingest_seq", start=1)


def replay_response_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the readings of each request day in turn; returns the fact table after the last."""
    wh = seeded_warehouse(spark, data_dir, "replay_log")
    load_by_day(wh, rows_by_request_day(read_measure_responses(spark, data_dir), read_reading_responses(spark, data_dir)))
    return wh.read_facts()


REPLAY_RESPONSE_LOG_SQL = f"""
WITH days AS (
  SELECT DISTINCT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM reading_responses
),
catalogs AS (
  SELECT upper(station_id) AS station_key, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS since, requested_at, request_id, body
  FROM measure_responses WHERE ({response_reason_sql()}) IS NULL
),
known AS (
  SELECT d.day, c.* FROM days d JOIN catalogs c ON c.since <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, station_key ORDER BY requested_at DESC, request_id DESC) = 1
),
measures AS (
  SELECT day, station_key, i ->> '@id' AS measure_id, i ->> 'parameter' AS parameter
  FROM (SELECT day, station_key, unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS i FROM known)
  WHERE i ->> 'parameter' IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')
),
answers AS (
  SELECT *, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
         unnest(generate_series(0, CAST(json_array_length(body, '$.items') AS BIGINT) - 1)) AS pos
  FROM reading_responses WHERE ({response_reason_sql()}) IS NULL
),
raw AS (
  SELECT a.day, m.station_key AS station_id, m.parameter,
         row_number() OVER (ORDER BY a.requested_at, a.request_id, a.pos, m.station_key, m.parameter) AS ingest_seq,
         json_extract(a.body, '$.items[' || a.pos || ']') ->> 'dateTime' AS date_time,
         TRY_CAST(json_extract(a.body, '$.items[' || a.pos || ']') ->> 'value' AS DOUBLE) AS value
  FROM answers a JOIN measures m ON m.measure_id = a.measure_id AND m.day = a.day
),
dedup AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY day, station_id, parameter, date_time ORDER BY ingest_seq DESC) = 1
),
offered AS (
  SELECT * FROM (
    SELECT ingest_seq, day, {normalized_sql('station_id')} AS station_id, {normalized_sql('parameter')} AS parameter,
           {parsed_time_sql('date_time')} AS date_time, value
    FROM dedup)
  WHERE date_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
{inserted_rows_sql('measurement_facts', leading='day')}
SELECT * FROM measurement_facts UNION ALL SELECT * FROM inserted
"""
