"""Strict runs: a station is loaded only if all of its own requests succeeded.

A station's run consists of its newest catalog request and the newest readings
request of every selected measure in that catalog.  An older good response never
stands in for a failed one, and failures of other requests don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.ranking import dense_positions_counted
from sensorlake.plans.catalog import catalog_columns, select_by_unit, tracked_measures
from sensorlake.plans.sql_common import response_reason_sql
from sensorlake.sources import classify_responses


@dataclass
class StationRuns:
    """All requests of all stations' runs, with the ``reason`` of failed ones and the items of readings."""

    requests: DataFrame

    @property
    def aborted(self) -> DataFrame:
        """(station_id, endpoint, request_id, reason) of every failed request."""
        return self.requests.where("reason is not null").select("station_id", "endpoint", "request_id", "reason").distinct()

    def numbered_rows(self) -> tuple[DataFrame, int]:
        """The raw rows of the stations without a failed request, and their number.

        ``ingest_seq`` numbers them by station, catalog position and reading position.
        """
        complete = self.requests.join(self.aborted.select("station_id").distinct(), "station_id", "left_anti")
        rows = complete.select("station_id", "item_pos", "parameter", F.posexplode("items").alias("reading_pos", "item"))
        order = [F.col("station_id").asc(), F.col("item_pos").asc(), F.col("reading_pos").asc()]
        raw, n = dense_positions_counted(rows, order, name="ingest_seq", start=1)
        fields = [F.col("item")["dateTime"].alias("date_time"), F.col("item")["value"].alias("value")]
        return raw.select("ingest_seq", "station_id", "parameter", *fields), n


def _newest(responses: DataFrame, group: Column, name: str) -> DataFrame:
    order = Window.partitionBy(name).orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    return responses.withColumn(name, group).withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def station_runs(
    measure_responses: DataFrame, reading_responses: DataFrame, rules: DataFrame | None = None, limit: int = 10
) -> StationRuns:
    """Find every station's requests; of each readings response, the first ``limit`` items count.

    ``rules`` (parameter, unit_name) select the measures; without them, all
    oxygen and conductivity measures are.  A selected measure that was never asked
    for gives no readings and aborts nothing.
    """
    catalogs = classify_responses(_newest(measure_responses, F.upper("station_id"), "station_key"), schemas.CATALOG_ITEM)
    listed = catalog_columns(catalogs.select("station_key", "request_id", F.posexplode("items").alias("item_pos", "item")))
    selected = tracked_measures(listed) if rules is None else select_by_unit(listed, rules)
    newest = _newest(reading_responses, F.col("measure_id"), "measure_id")
    asked = selected.select("station_id", "item_pos", "measure_id", "parameter").join(newest, "measure_id")
    readings = classify_responses(asked, schemas.READING_ITEM).select(
        "station_id", F.lit("readings").alias("endpoint"), "request_id", "reason", "item_pos", "parameter", F.slice("items", 1, limit).alias("items")
    )
    requests = catalogs.select(F.col("station_key").alias("station_id"), F.lit("catalog").alias("endpoint"), "request_id", "reason")
    return StationRuns(requests.unionByName(readings, allowMissingColumns=True))


def strict_raw_cte() -> str:
    """CTE ``raw`` (see ``fetch_raw_cte``) of the stations whose own requests all succeeded."""
    newest = "ORDER BY requested_at DESC, request_id DESC) = 1"
    return f"""
own_catalogs AS (
  SELECT upper(station_id) AS station_key, *, {response_reason_sql()} AS reason FROM measure_responses
  QUALIFY row_number() OVER (PARTITION BY station_key {newest}
),
listed AS (
  SELECT *, unnest(generate_series(0, CAST(json_array_length(body, '$.items') AS BIGINT) - 1)) AS item_pos
  FROM own_catalogs WHERE reason IS NULL
),
own_measures AS (
  SELECT station_key, item_pos, i ->> '@id' AS measure_id, i ->> 'parameter' AS parameter
  FROM (SELECT *, json_extract(body, '$.items[' || item_pos || ']') AS i FROM listed)
  WHERE EXISTS (SELECT 1 FROM parameter_rules r WHERE r.parameter = i ->> 'parameter'
                AND (r.unit_name IS NULL OR lower(r.unit_name) = lower(coalesce(i ->> 'unitName', ''))))
),
own_readings AS (
  SELECT *, {response_reason_sql()} AS reason FROM reading_responses
  QUALIFY row_number() OVER (PARTITION BY measure_id {newest}
),
aborted AS (
  SELECT station_key FROM own_catalogs WHERE reason IS NOT NULL
  UNION SELECT station_key FROM own_measures JOIN own_readings USING (measure_id) WHERE reason IS NOT NULL
),
returned AS (
  SELECT m.*, r.body, unnest(generate_series(0, least(CAST(json_array_length(r.body, '$.items') AS BIGINT), 10) - 1)) AS reading_pos
  FROM own_measures m JOIN own_readings r USING (measure_id) WHERE station_key NOT IN (FROM aborted)
),
raw AS (
  SELECT row_number() OVER (ORDER BY station_key, item_pos, reading_pos) AS ingest_seq, station_key AS station_id, parameter,
         json_extract(body, '$.items[' || reading_pos || ']') ->> 'dateTime' AS date_time,
         TRY_CAST(json_extract(body, '$.items[' || reading_pos || ']') ->> 'value' AS DOUBLE) AS value
  FROM returned
)"""
