"""Jobs over the logged API responses: catalogs, readings, failures and requests.

A strict run aborts on any failed response; the jobs here take the lenient
policy (failed responses give no rows) and report the failures separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import utc_date
from sensorlake.functions.urls import catalog_url, readings_url
from sensorlake.operators import TARGET_PARAMETERS
from sensorlake.operators.ranking import dense_positions_counted
from sensorlake.operators.series import previous_value
from sensorlake.operators.dedup import distinct_arrivals
from sensorlake.plans.sql_common import catalog_items_cte, latest_catalog_cte, response_reason_sql
from sensorlake.sources import (
    catalog_items,
    classify_responses,
    read_landed_readings,
    read_measure_responses,
    read_reading_responses,
    reading_items,
)
from sensorlake.sources.landed import read_parameter_rules

# --- catalogs -------------------------------------------------------------------


def catalog_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per measure listed by each usable catalog response."""
    return catalog_items(read_measure_responses(spark, data_dir))


def newest_usable(classified: DataFrame, group: Column, name: str) -> DataFrame:
    """Per group, the usable response with the latest request time, ties to the higher id."""
    w = Window.partitionBy(name).orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    return (
        classified.where("usable")
        .withColumn(name, group)
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
    )


CATALOG_FROM_RESPONSES_SQL = f"WITH {catalog_items_cte()} SELECT * FROM catalog_items"


def catalog_columns(items: DataFrame) -> DataFrame:
    """The columns of a station's catalog from its unnested items."""
    return items.select(
        F.col("station_key").alias("station_id"),
        F.col("item_pos").cast("int").alias("item_pos"),
        "request_id",
        F.col("item")["@id"].alias("measure_id"),
        F.col("item")["parameter"].alias("parameter"),
        F.col("item")["unitName"].alias("unit_name"),
        F.col("item")["station"]["label"].alias("station_name"),
    )


def latest_catalog(measure_responses: DataFrame) -> DataFrame:
    """Each station's current catalog: the items of its newest usable catalog response."""
    classified = classify_responses(measure_responses, schemas.CATALOG_ITEM)
    newest = newest_usable(classified, F.upper("station_id"), "station_key")
    return catalog_columns(newest.select("station_key", "request_id", F.posexplode("items").alias("item_pos", "item")))


def latest_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current measure catalog of every station (upper-cased station codes)."""
    return latest_catalog(read_measure_responses(spark, data_dir))


LATEST_STATION_CATALOG_SQL = f"WITH {catalog_items_cte()}, {latest_catalog_cte()} SELECT * FROM latest_catalog"


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures added or removed between consecutive usable catalogs of a station."""
    classified = classify_responses(read_measure_responses(spark, data_dir), schemas.CATALOG_ITEM).where("usable")
    sets = classified.select(
        F.upper("station_id").alias("station_id"),
        "request_id",
        "requested_at",
        F.array_distinct(F.transform("items", lambda i: i["@id"])).alias("ids"),
    )
    # The previous response of the same station, found per station and day so
    # that a station with very many responses is not sorted in one task.
    pairs = previous_value(sets, ["station_id"], ["requested_at", "request_id"], "ids", "_prev").where(
        F.col("_prev").isNotNull()
    )
    added = pairs.select(
        "station_id", "request_id", F.explode(F.array_except("ids", "_prev")).alias("measure_id"), F.lit("added").alias("change")
    )
    removed = pairs.select(
        "station_id", "request_id", F.explode(F.array_except("_prev", "ids")).alias("measure_id"), F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


CATALOG_CHANGES_SQL = f"""
WITH {catalog_items_cte()},
sets AS (
  SELECT upper(u.station_id) AS station_id, u.request_id, u.requested_at,
         coalesce((SELECT list(DISTINCT measure_id) FROM catalog_items c WHERE c.request_id = u.request_id), []) AS ids
  FROM usable_catalogs u
),
pairs AS (
  SELECT *, lag(ids) OVER (PARTITION BY station_id ORDER BY requested_at, request_id) AS prev FROM sets
)
SELECT station_id, request_id, unnest(list_filter(ids, lambda x: NOT list_contains(prev, x))) AS measure_id, 'added' AS change
FROM pairs WHERE prev IS NOT NULL
UNION ALL
SELECT station_id, request_id, unnest(list_filter(prev, lambda x: NOT list_contains(ids, x))), 'removed'
FROM pairs WHERE prev IS NOT NULL
"""


def two_unit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station parameters served by several current measures, with their units."""
    current = latest_station_catalog(spark, data_dir)
    return (
        current.groupBy("station_id", "parameter")
        .agg(
            F.count_distinct("measure_id").alias("measures"),
            F.array_sort(F.collect_set(F.coalesce("unit_name", F.lit("")))).alias("units"),
        )
        .where(F.col("measures") >= 2)
    )


TWO_UNIT_SERIES_SQL = f"""
WITH {catalog_items_cte()}, {latest_catalog_cte()}
SELECT station_id, parameter, count(DISTINCT measure_id) AS measures,
       list_sort(list(DISTINCT coalesce(unit_name, ''))) AS units
FROM latest_catalog GROUP BY station_id, parameter HAVING count(DISTINCT measure_id) >= 2
"""


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed measures that no usable catalog response ever lists."""
    listed = catalog_from_responses(spark, data_dir).select("measure_id").distinct()
    landed = read_landed_readings(spark, data_dir)
    per_measure = landed.groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_measure.join(listed, "measure_id", "left_anti")


ORPHAN_READINGS_SQL = f"""
WITH {catalog_items_cte()}
SELECT measure_id, count(*) AS rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM readings_landed WHERE measure_id NOT IN (SELECT measure_id FROM catalog_items WHERE measure_id IS NOT NULL)
GROUP BY measure_id
"""


# --- measure selection --------------------------------------------------------------


def select_target_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose parameter is exactly dissolved oxygen or conductivity."""
    return catalog_from_responses(spark, data_dir).where(F.col("parameter").isin(list(TARGET_PARAMETERS)))


SELECT_TARGET_PARAMETERS_SQL = f"""
WITH {catalog_items_cte()}
SELECT * FROM catalog_items WHERE parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')
"""


def _unit_matches(rule_unit: Column, unit: Column) -> Column:
    return rule_unit.isNull() | (F.lower(rule_unit) == F.lower(F.coalesce(unit, F.lit(""))))


def select_by_unit(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows matching a rule: same parameter, and the rule's unit (any when NULL), ignoring case."""
    r = rules.select(F.col("parameter").alias("_rp"), F.col("unit_name").alias("_ru"))
    cond = (catalog["parameter"] == r["_rp"]) & _unit_matches(r["_ru"], catalog["unit_name"])
    return catalog.join(r, cond, "left_semi")


def tracked_measures(catalog: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """The catalog's oxygen and conductivity measures; with ``rules``, only those in a rule's unit."""
    tracked = catalog.where(F.col("parameter").isin(list(TARGET_PARAMETERS)))
    return tracked if rules is None else select_by_unit(tracked, rules)


def select_measures_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-aware selection of catalog measures against the parameter rules."""
    return select_by_unit(catalog_from_responses(spark, data_dir), read_parameter_rules(spark, data_dir))


SELECT_MEASURES_BY_UNIT_SQL = f"""
WITH {catalog_items_cte()}
SELECT * FROM catalog_items c WHERE EXISTS (
  SELECT 1 FROM parameter_rules r WHERE r.parameter = c.parameter
  AND (r.unit_name IS NULL OR lower(r.unit_name) = lower(coalesce(c.unit_name, ''))))
"""


def unit_mismatch_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalog measures of a tracked parameter in another unit than the rule's."""
    current = latest_station_catalog(spark, data_dir)
    rules = read_parameter_rules(spark, data_dir).where(F.col("unit_name").isNotNull())
    r = rules.select(F.col("parameter").alias("_rp"), F.col("unit_name").alias("expected_unit"))
    cond = (current["parameter"] == r["_rp"]) & (
        F.lower(r["expected_unit"]) != F.lower(F.coalesce(current["unit_name"], F.lit("")))
    )
    return current.join(r, cond).select(
        "station_id", "measure_id", "parameter", "unit_name", "expected_unit"
    )


UNIT_MISMATCH_MEASURES_SQL = f"""
WITH {catalog_items_cte()}, {latest_catalog_cte()}
SELECT c.station_id, c.measure_id, c.parameter, c.unit_name, r.unit_name AS expected_unit
FROM latest_catalog c JOIN parameter_rules r ON r.parameter = c.parameter
WHERE r.unit_name IS NOT NULL AND lower(r.unit_name) <> lower(coalesce(c.unit_name, ''))
"""


# --- readings from responses ------------------------------------------------------------


def readings_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per returned reading (first 10 items) of each usable readings response."""
    return reading_items(read_reading_responses(spark, data_dir))


READINGS_FROM_RESPONSES_SQL = f"""
WITH usable AS (SELECT * FROM reading_responses WHERE ({response_reason_sql()}) IS NULL),
pos AS (
  SELECT *, unnest(generate_series(0, least(CAST(json_array_length(body, '$.items') AS BIGINT), 10) - 1)) AS item_pos
  FROM usable
)
SELECT request_id, CAST(item_pos AS INTEGER) AS item_pos, measure_id,
       json_extract(body, '$.items[' || item_pos || ']') ->> 'dateTime' AS date_time,
       TRY_CAST(json_extract(body, '$.items[' || item_pos || ']') ->> 'value' AS DOUBLE) AS value,
       json_extract(body, '$.items[' || item_pos || ']') ->> 'quality' AS quality
FROM pos
"""


def join_measure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings of the current catalogs' oxygen and conductivity measures."""
    selected = latest_station_catalog(spark, data_dir).where(F.col("parameter").isin(list(TARGET_PARAMETERS)))
    selected = selected.select("measure_id", "station_id", "parameter", "unit_name")
    landed = read_landed_readings(spark, data_dir).select(
        "ingest_seq", F.col("measure_id"), F.col("date_time"), F.col("value")
    )
    # Joined first, so that only matching rows are deduplicated.
    joined = landed.join(selected, "measure_id")
    one = joined.dropDuplicates(["ingest_seq", "station_id", "measure_id"])
    return one.select("ingest_seq", "station_id", "parameter", "unit_name", "date_time", "value")


JOIN_MEASURE_READINGS_SQL = f"""
WITH {catalog_items_cte()}, {latest_catalog_cte()},
landed AS (SELECT DISTINCT ON (ingest_seq) * FROM readings_landed)
SELECT l.ingest_seq, c.station_id, c.parameter, c.unit_name, l.date_time, l.value
FROM landed l JOIN latest_catalog c ON l.measure_id = c.measure_id
WHERE c.parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')
"""


def fetch_raw_counted(
    measure_responses: DataFrame,
    reading_responses: DataFrame,
    limit: int = 10,
    catalog: DataFrame | None = None,
    rules: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Live-path raw rows and their number.

    Newest usable catalog per station, its oxygen and conductivity measures,
    the first ``limit`` items of each measure's newest usable readings
    response.  Returns ``ingest_seq, station_id, parameter, date_time,
    value`` with ``ingest_seq`` numbering rows 1, 2, ... by station, catalog
    position and reading position.  ``catalog`` may pass in an already
    computed :func:`latest_catalog`, and ``rules`` narrow the measures to the
    rules' units (see :func:`tracked_measures`).
    """
    current = catalog if catalog is not None else latest_catalog(measure_responses)
    selected = tracked_measures(current, rules)
    classified = classify_responses(reading_responses, schemas.READING_ITEM)
    newest = newest_usable(classified, F.col("measure_id"), "measure_key").select(
        F.col("measure_key").alias("measure_id"), "items"
    )
    items = newest.select("measure_id", F.posexplode(F.slice("items", 1, limit)).alias("reading_pos", "item"))
    rows = selected.join(items, "measure_id").select(
        "station_id",
        F.col("item_pos").alias("catalog_pos"),
        "reading_pos",
        "parameter",
        F.col("item")["dateTime"].alias("date_time"),
        F.col("item")["value"].alias("value"),
    )
    order = [F.col("station_id").asc(), F.col("catalog_pos").asc(), F.col("reading_pos").asc()]
    numbered, n = dense_positions_counted(rows, order, name="ingest_seq", start=1)
    return numbered.select("ingest_seq", "station_id", "parameter", "date_time", "value"), n


def fetch_raw(measure_responses: DataFrame, reading_responses: DataFrame, limit: int = 10) -> DataFrame:
    """Live-path raw rows (see :func:`fetch_raw_counted`)."""
    return fetch_raw_counted(measure_responses, reading_responses, limit)[0]


def fetch_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-column raw rows a whole run fetches, from the logged responses."""
    return fetch_raw(read_measure_responses(spark, data_dir), read_reading_responses(spark, data_dir))


def fetch_raw_cte() -> str:
    """CTE ``raw``: the live-path raw rows (``ingest_seq, station_id, parameter, date_time, value``)."""
    return f"""{catalog_items_cte()}, {latest_catalog_cte()},
usable_readings AS (SELECT * FROM reading_responses WHERE ({response_reason_sql()}) IS NULL),
newest_readings AS (
  SELECT * FROM usable_readings
  QUALIFY row_number() OVER (PARTITION BY measure_id ORDER BY requested_at DESC, request_id DESC) = 1
),
reading_pos AS (
  SELECT *, unnest(generate_series(0, least(CAST(json_array_length(body, '$.items') AS BIGINT), 10) - 1)) AS reading_pos
  FROM newest_readings
),
raw_unnumbered AS (
  SELECT c.station_id, c.item_pos, p.reading_pos, c.parameter,
         json_extract(p.body, '$.items[' || p.reading_pos || ']') ->> 'dateTime' AS date_time,
         TRY_CAST(json_extract(p.body, '$.items[' || p.reading_pos || ']') ->> 'value' AS DOUBLE) AS value
  FROM latest_catalog c JOIN reading_pos p ON p.measure_id = c.measure_id
  WHERE c.parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')
),
raw AS (
  SELECT row_number() OVER (ORDER BY station_id, item_pos, reading_pos) AS ingest_seq,
         station_id, parameter, date_time, value
  FROM raw_unnumbered
)"""


FETCH_RAW_READINGS_SQL = f"WITH {fetch_raw_cte()} SELECT * FROM raw"


# --- failures, health, retries and requests ---------------------------------------------


def classify_both(measure_responses: DataFrame, reading_responses: DataFrame) -> DataFrame:
    """Both endpoints' responses with ``endpoint``, ``reason`` and ``usable`` (items dropped)."""
    catalog = classify_responses(measure_responses, schemas.CATALOG_ITEM).select(
        F.lit("catalog").alias("endpoint"), "request_id", "url", "requested_at", "status", "reason", "usable",
        F.size("items").alias("n_items"),
    )
    readings = classify_responses(reading_responses, schemas.READING_ITEM).select(
        F.lit("readings").alias("endpoint"), "request_id", "url", "requested_at", "status", "reason", "usable",
        F.size("items").alias("n_items"),
    )
    return catalog.unionByName(readings)


def classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_both(read_measure_responses(spark, data_dir), read_reading_responses(spark, data_dir))


CLASSIFIED_SQL = f"""
classified AS (
  SELECT 'catalog' AS endpoint, request_id, url, requested_at, status, {response_reason_sql()} AS reason,
         CASE WHEN json_valid(body) THEN json_array_length(body, '$.items') END AS n_items FROM measure_responses
  UNION ALL
  SELECT 'readings', request_id, url, requested_at, status, {response_reason_sql()},
         CASE WHEN json_valid(body) THEN json_array_length(body, '$.items') END FROM reading_responses
)"""


def response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged response that would abort a strict run, with its reason."""
    return classified_responses(spark, data_dir).where(~F.col("usable")).select("endpoint", "request_id", "status", "reason")


RESPONSE_FAILURES_SQL = f"WITH {CLASSIFIED_SQL} SELECT endpoint, request_id, status, reason FROM classified WHERE reason IS NOT NULL"


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and UTC request day: requests, usable, empty and failures by reason."""
    rows = classified_responses(spark, data_dir)

    def count_reason(reason: str) -> Column:
        return F.count(F.when(F.col("reason") == reason, 1)).alias({"http_error": "http_errors", "timeout": "timeouts"}.get(reason, reason))

    return rows.groupBy("endpoint", utc_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("usable"), 1)).alias("ok"),
        F.count(F.when(F.col("usable") & (F.col("n_items") == 0), 1)).alias("empty"),
        count_reason("timeout"),
        count_reason("http_error"),
        count_reason("malformed"),
        count_reason("no_items"),
    )


FETCH_HEALTH_DAILY_SQL = f"""
WITH {CLASSIFIED_SQL}
SELECT endpoint, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (reason IS NULL) AS ok, count(*) FILTER (reason IS NULL AND n_items = 0) AS empty,
       count(*) FILTER (reason = 'timeout') AS timeouts, count(*) FILTER (reason = 'http_error') AS http_errors,
       count(*) FILTER (reason = 'malformed') AS malformed, count(*) FILTER (reason = 'no_items') AS no_items
FROM classified GROUP BY 1, 2
"""


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs whose latest attempt failed: attempts, failures and the last failure's reason."""
    rows = classified_responses(spark, data_dir)
    last = F.max_by(F.struct("usable", "request_id", "reason"), F.struct("requested_at", "request_id"))
    per_url = rows.groupBy("endpoint", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~F.col("usable"), 1)).alias("failed_attempts"),
        last.alias("_last"),
    )
    return per_url.where(~F.col("_last.usable")).select(
        "endpoint",
        "url",
        "attempts",
        "failed_attempts",
        F.col("_last.request_id").alias("last_request_id"),
        F.col("_last.reason").alias("last_reason"),
    )


RETRY_CANDIDATES_SQL = f"""
WITH {CLASSIFIED_SQL},
per_url AS (
  SELECT endpoint, url, count(*) AS attempts, count(*) FILTER (reason IS NOT NULL) AS failed_attempts,
         arg_max(request_id, (requested_at, request_id)) AS last_request_id,
         arg_max_null(reason, (requested_at, request_id)) AS last_reason
  FROM classified GROUP BY endpoint, url
)
SELECT * FROM per_url WHERE last_reason IS NOT NULL
"""


def request_urls(spark: SparkSession, data_dir: str, base_url: str | None = None) -> DataFrame:
    """Catalog URL of every requested station and readings URL of every listed measure."""
    responses = read_measure_responses(spark, data_dir)
    stations = responses.select(F.upper("station_id").alias("target")).distinct()
    url = catalog_url(F.col("target")) if base_url is None else catalog_url(F.col("target"), base_url)
    catalog = stations.select(F.lit("catalog").alias("kind"), "target", url.alias("url"))
    measures = catalog_items(responses).select(F.col("measure_id").alias("target")).distinct()
    measures = measures.where(F.col("target").isNotNull())
    readings = measures.select(F.lit("readings").alias("kind"), "target", readings_url(F.col("target")).alias("url"))
    return catalog.unionByName(readings)
