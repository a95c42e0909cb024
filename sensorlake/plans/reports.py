"""Reports over the landed readings and their clean rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.config import new_run_dir
from sensorlake.functions import (
    format_stored_time,
    is_lenient_number,
    is_strict_number,
    normalize_text,
    ntz_to_epoch_micros,
    parse_number_text,
    parse_reading_time,
    station_key,
    utc_date,
)
from sensorlake.operators import (
    TARGET_PARAMETERS,
    clean_readings,
    dense_positions,
    distinct_arrivals,
    keep_last_arrival,
    latest_per_group,
    stored_order,
)
from sensorlake.operators.dedup import RAW_KEY
from sensorlake.operators.quarantine import split_readings
from sensorlake.operators.series import previous_in_series, trailing_stats
from sensorlake.plans.common import finite, lenient_clean
from sensorlake.plans.sql_common import (
    DECIMAL_PATTERN,
    clean_rows_cte,
    lenient_value_sql,
    normalized_sql,
    parsed_time_sql,
    trimmed_sql,
)
from sensorlake.sources import read_landed_readings
from sensorlake.sources.landed import read_parameter_rules, read_station_updates

SERIES = ["station_id", "parameter"]


# --- per-series views ---------------------------------------------------------


def current_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest clean reading of every station and parameter (the chain with N = 1)."""
    latest = lenient_clean(spark, data_dir, per_series_limit=1)
    return latest.select("station_id", "parameter", "date_time", "value", "ingest_seq")


CURRENT_STATION_READINGS_SQL = f"""
WITH {clean_rows_cte()}
SELECT station_id, parameter, date_time, value, ingest_seq FROM clean
QUALIFY row_number() OVER (PARTITION BY station_id, parameter ORDER BY date_time DESC, ingest_seq) = 1
"""


def daily_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, parameter and reading day: count, min, max and mean of finite clean values."""
    clean = finite(lenient_clean(spark, data_dir, None))
    return clean.groupBy("station_id", "parameter", F.to_date("date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


DAILY_SERIES_STATS_SQL = f"""
WITH {clean_rows_cte()}
SELECT station_id, parameter, CAST(date_time AS DATE) AS day, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM clean WHERE NOT isinf(value)
GROUP BY ALL
"""


def station_reporting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: landed rows, clean rows, their ratio, parameters and time span."""
    landed = distinct_arrivals(read_landed_readings(spark, data_dir).select("ingest_seq", "station_id"))
    landed_counts = landed.groupBy(normalize_text("station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("landed_rows")
    )
    clean = lenient_clean(spark, data_dir, None)
    clean_stats = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.array_sort(F.collect_set("parameter")).alias("parameters"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )
    joined = landed_counts.join(clean_stats, "station_id", "left")
    clean_rows = F.coalesce("clean_rows", F.lit(0)).cast("long")
    return joined.select(
        "station_id",
        "landed_rows",
        clean_rows.alias("clean_rows"),
        (clean_rows / F.col("landed_rows")).cast("double").alias("usable_share"),
        F.coalesce("parameters", F.array().cast("array<string>")).alias("parameters"),
        "first_time",
        "last_time",
    )


STATION_REPORTING_SUMMARY_SQL = f"""
WITH {clean_rows_cte()},
landed AS (
  SELECT {normalized_sql('station_id')} AS station_id, count(DISTINCT ingest_seq) AS landed_rows
  FROM readings_landed GROUP BY 1
),
stats AS (
  SELECT station_id, count(*) AS clean_rows, list_sort(list(DISTINCT parameter)) AS parameters,
         min(date_time) AS first_time, max(date_time) AS last_time
  FROM clean GROUP BY 1
)
SELECT l.station_id, l.landed_rows, coalesce(s.clean_rows, 0) AS clean_rows,
       coalesce(s.clean_rows, 0) / l.landed_rows AS usable_share,
       coalesce(s.parameters, []) AS parameters, s.first_time, s.last_time
FROM landed l LEFT JOIN stats s USING (station_id)
"""


def out_of_range_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings outside the plausible range of their parameter's rule."""
    rules = read_parameter_rules(spark, data_dir).select(
        normalize_text("parameter").alias("parameter"), "valid_min", "valid_max"
    )
    clean = lenient_clean(spark, data_dir, None)
    return (
        clean.join(rules, "parameter")
        .where((F.col("value") < F.col("valid_min")) | (F.col("value") > F.col("valid_max")))
        .select("ingest_seq", "station_id", "parameter", "date_time", "value", "valid_min", "valid_max")
    )


OUT_OF_RANGE_READINGS_SQL = f"""
WITH {clean_rows_cte()}
SELECT c.ingest_seq, c.station_id, c.parameter, c.date_time, c.value, r.valid_min, r.valid_max
FROM clean c JOIN parameter_rules r ON {normalized_sql('r.parameter')} = c.parameter
WHERE c.value < r.valid_min OR c.value > r.valid_max
"""


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised station and parameter: rows lacking a usable time or value."""
    landed = distinct_arrivals(read_landed_readings(spark, data_dir))
    no_time = parse_reading_time("date_time").isNull()
    no_value = ~is_lenient_number("value")
    return landed.groupBy(
        normalize_text("station_id").alias("station_id"), normalize_text("parameter").alias("parameter")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(no_time, 1)).alias("no_time"),
        F.count(F.when(no_value, 1)).alias("no_value"),
        F.count(F.when(no_time | no_value, 1)).alias("incomplete"),
    )


MISSING_VALUE_REPORT_SQL = f"""
WITH landed AS (SELECT DISTINCT ON (ingest_seq) * FROM readings_landed),
flags AS (
  SELECT {normalized_sql('station_id')} AS station_id, {normalized_sql('parameter')} AS parameter,
         ({parsed_time_sql('date_time')}) IS NULL AS no_time,
         ({lenient_value_sql('value')}) IS NULL AS no_value
  FROM landed
)
SELECT station_id, parameter, count(*) AS rows, count(*) FILTER (no_time) AS no_time,
       count(*) FILTER (no_value) AS no_value, count(*) FILTER (no_time OR no_value) AS incomplete
FROM flags GROUP BY ALL
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than an hour between consecutive clean readings of a series."""
    clean = lenient_clean(spark, data_dir, None)
    with_prev = previous_in_series(clean, SERIES, "date_time", "gap_start")
    seconds = F.floor(
        (ntz_to_epoch_micros("date_time") - ntz_to_epoch_micros("gap_start")) / F.lit(1000000)
    ).cast("long")
    return (
        with_prev.where(F.col("gap_start").isNotNull())
        .withColumn("gap_seconds", seconds)
        .where(
            (ntz_to_epoch_micros("date_time") - ntz_to_epoch_micros("gap_start")) > F.lit(3600 * 1000000)
        )
        .select("station_id", "parameter", "gap_start", F.col("date_time").alias("gap_end"), "gap_seconds")
    )


SERIES_GAPS_SQL = f"""
WITH {clean_rows_cte()},
times AS (SELECT DISTINCT station_id, parameter, date_time FROM clean),
pairs AS (
  SELECT station_id, parameter, lag(date_time) OVER (PARTITION BY station_id, parameter ORDER BY date_time) AS gap_start,
         date_time AS gap_end FROM times
)
SELECT station_id, parameter, gap_start, gap_end,
       CAST(floor(epoch_us(gap_end - gap_start) / 1000000) AS BIGINT) AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) > 3600000000
"""


def spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than 4 population SDs from the mean of the 8 readings before them."""
    clean = finite(lenient_clean(spark, data_dir, None))
    one_per_time = keep_last_arrival(clean, key=("station_id", "parameter", "date_time"))
    stats = trailing_stats(one_per_time, SERIES, "date_time", "value", 8)
    return stats.where(
        (F.col("prior_n") == 8)
        & (F.col("prior_sd") > 0)
        & (F.abs(F.col("value") - F.col("prior_mean")) > 4 * F.col("prior_sd"))
    ).select(
        "ingest_seq",
        "station_id",
        "parameter",
        "date_time",
        "value",
        F.col("prior_mean").alias("baseline_mean"),
        F.col("prior_sd").alias("baseline_sd"),
    )


SPIKE_FLAGS_SQL = f"""
WITH {clean_rows_cte()},
one AS (
  SELECT * FROM clean WHERE NOT isinf(value)
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, date_time ORDER BY ingest_seq DESC) = 1
),
stats AS (
  SELECT *, count(value) OVER w AS n, avg(value) OVER w AS m, stddev_pop(value) OVER w AS sd
  FROM one
  WINDOW w AS (PARTITION BY station_id, parameter ORDER BY date_time ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT ingest_seq, station_id, parameter, date_time, value, m AS baseline_mean, sd AS baseline_sd
FROM stats WHERE n = 8 AND sd > 0 AND abs(value - m) > 4 * sd
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC landing day: readings that landed over a day after their time."""
    landed = distinct_arrivals(read_landed_readings(spark, data_dir))
    parsed = parse_reading_time("date_time")
    late_micros = F.unix_micros("landed_at") - ntz_to_epoch_micros(parsed)
    rows = landed.select(
        station_key("station_id").alias("station_id"),
        utc_date("landed_at").alias("landed_day"),
        late_micros.alias("late_micros"),
    ).where(F.col("late_micros") > F.lit(86400 * 1000000))
    return rows.groupBy("station_id", "landed_day").agg(
        F.count(F.lit(1)).alias("late_rows"),
        (F.max("late_micros") / F.lit(3600.0 * 1000000)).alias("max_late_hours"),
    )


LATE_ARRIVALS_SQL = f"""
WITH landed AS (SELECT DISTINCT ON (ingest_seq) * FROM readings_landed),
rows AS (
  SELECT upper(trim(station_id)) AS station_id, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day,
         epoch_us(landed_at) - epoch_us(({parsed_time_sql('date_time')})) AS late
  FROM landed
)
SELECT station_id, landed_day, count(*) AS late_rows, max(late) / 3600000000.0 AS max_late_hours
FROM rows WHERE late > 86400000000 GROUP BY ALL
"""


def correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys landed with at least two different value texts: first and last value."""
    key = ["station_id", "parameter", "date_time"]
    landed = read_landed_readings(spark, data_dir).select(*key, "value", "ingest_seq")
    # Copies go first, spread over all sequence numbers; what is left of a hot
    # key is then counted before the shuffle.
    one_each = landed.groupBy(*key, "ingest_seq").agg(F.max("value").alias("value"))
    return (
        one_each.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            ((F.min("value") < F.max("value")) | ((F.count("value") > 0) & (F.count("value") < F.count(F.lit(1))))).alias("_differ"),
            F.min_by("value", "ingest_seq").alias("first_value"),
            F.max_by("value", "ingest_seq").alias("last_value"),
            F.max("ingest_seq").alias("last_ingest_seq"),
        )
        .where("_differ")
        .drop("_differ")
    )


CORRECTION_REPORT_SQL = """
WITH landed AS (SELECT DISTINCT ON (ingest_seq) * FROM readings_landed)
SELECT station_id, parameter, date_time, count(*) AS versions,
       arg_min_null(value, ingest_seq) AS first_value, arg_max_null(value, ingest_seq) AS last_value,
       max(ingest_seq) AS last_ingest_seq
FROM landed GROUP BY station_id, parameter, date_time
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
"""


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files holding exact re-deliveries: rows, distinct sequence numbers and extra copies."""
    landed = read_landed_readings(spark, data_dir).select("file_name", "ingest_seq")
    # Nearly every pair occurs once, so rows are dealt out before they are counted;
    # a fixed number of parts keeps each part's counts small.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    copies = landed.repartition(parts, "file_name", "ingest_seq").groupBy("file_name", "ingest_seq").count()
    return (
        copies.groupBy("file_name")
        .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_seq"))
        .withColumn("extra_copies", F.col("rows") - F.col("distinct_seq"))
        .where(F.col("extra_copies") > 0)
    )


REDELIVERED_ROWS_SQL = """
SELECT file_name, count(*) AS rows, count(DISTINCT ingest_seq) AS distinct_seq,
       count(*) - count(DISTINCT ingest_seq) AS extra_copies
FROM readings_landed GROUP BY file_name HAVING count(*) > count(DISTINCT ingest_seq)
"""



# --- the cleaning steps, each on its own ----------------------------------------


def dedup_last_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived row per raw (station_id, parameter, date_time) text."""
    # All columns are kept and most keys occur once: dealt out by key first, so that
    # no task sorts a whole input split.
    return keep_last_arrival(read_landed_readings(spark, data_dir).repartition(*RAW_KEY))


DEDUP_LAST_ARRIVAL_SQL = """
SELECT * FROM readings_landed
QUALIFY row_number() OVER (PARTITION BY station_id, parameter, date_time ORDER BY ingest_seq DESC) = 1
"""


def drop_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row with a usable time and value; zero, negative and infinite values stay."""
    landed = read_landed_readings(spark, data_dir)
    rows = landed.select(
        "ingest_seq",
        "station_id",
        "parameter",
        parse_reading_time("date_time").alias("date_time"),
        F.when(is_lenient_number("value"), parse_number_text("value")).alias("value"),
    )
    return rows.where(F.col("date_time").isNotNull() & F.col("value").isNotNull())


DROP_MISSING_READINGS_SQL = f"""
SELECT * FROM (
  SELECT ingest_seq, station_id, parameter, {parsed_time_sql('date_time')} AS date_time,
         {lenient_value_sql('value')} AS value
  FROM readings_landed)
WHERE date_time IS NOT NULL AND value IS NOT NULL
"""


def normalize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column except ``value``: spaces to ``_``, then lower case."""
    landed = read_landed_readings(spark, data_dir)
    cols = [
        normalize_text(f.name).alias(f.name) if f.dataType.simpleString() == "string" and f.name != "value" else F.col(f.name)
        for f in landed.schema.fields
    ]
    return landed.select(*cols)


NORMALIZE_TEXT_COLUMNS_SQL = f"""
SELECT ingest_seq, {normalized_sql('file_name')} AS file_name, {normalized_sql('station_id')} AS station_id,
       {normalized_sql('measure_id')} AS measure_id, {normalized_sql('parameter')} AS parameter,
       {normalized_sql('unit_name')} AS unit_name, {normalized_sql('date_time')} AS date_time, value,
       {normalized_sql('quality')} AS quality, landed_at
FROM readings_landed
"""


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landed time text with its parsed wall-clock timestamp."""
    texts = read_landed_readings(spark, data_dir).select("date_time").distinct()
    return texts.select("date_time", parse_reading_time("date_time").alias("parsed"))


PARSE_READING_TIMES_SQL = f"""
SELECT date_time, {parsed_time_sql('date_time')} AS parsed FROM (SELECT DISTINCT date_time FROM readings_landed)
"""


def cast_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null value text: its number, and whether a strict cast accepts it."""
    texts = read_landed_readings(spark, data_dir).select("value").where(F.col("value").isNotNull()).distinct()
    return texts.select(
        "value",
        F.when(is_strict_number("value"), parse_number_text("value")).alias("number"),
        is_strict_number("value").alias("valid"),
    )


CAST_READING_VALUES_SQL = f"""
SELECT value,
       CASE WHEN regexp_matches({trimmed_sql('value')}, '{DECIMAL_PATTERN}') THEN TRY_CAST({trimmed_sql('value')} AS DOUBLE)
            WHEN lower({trimmed_sql('value')}) IN ('nan', 'infinity', '-infinity') THEN CAST(lower({trimmed_sql('value')}) AS DOUBLE)
       END AS number,
       regexp_matches({trimmed_sql('value')}, '{DECIMAL_PATTERN}')
         OR lower({trimmed_sql('value')}) IN ('nan', 'infinity', '-infinity') AS valid
FROM (SELECT DISTINCT value FROM readings_landed WHERE value IS NOT NULL)
"""


def format_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parseable time text with its stored form ``YYYY-MM-DD HH:MM:SS``."""
    texts = read_landed_readings(spark, data_dir).select("date_time").distinct()
    parsed = texts.select("date_time", parse_reading_time("date_time").alias("_t")).where(F.col("_t").isNotNull())
    return parsed.select("date_time", format_stored_time("_t").alias("stored"))


FORMAT_READING_TIMES_SQL = f"""
SELECT date_time, strftime(t, '%Y-%m-%d %H:%M:%S') AS stored FROM (
  SELECT date_time, {parsed_time_sql('date_time')} AS t FROM (SELECT DISTINCT date_time FROM readings_landed))
WHERE t IS NOT NULL
"""


# --- profiles and scans -------------------------------------------------------------


def profile_landed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, its type, non-null count and exact distinct count."""
    landed = read_landed_readings(spark, data_dir)

    def profile(position: int, field: T.StructField) -> DataFrame:
        return landed.agg(F.count(F.lit(1)).alias("rows"), F.count(field.name).alias("non_null"), F.count_distinct(field.name).alias("distinct_values")).select(
            F.lit(position).alias("position"), F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            "rows", "non_null", "distinct_values",
        )

    # One scan per column, of that column only: together they read the table
    # once, while several exact distinct counts in one aggregate copy every row
    # for each of them.
    return reduce(DataFrame.unionByName, [profile(i, f) for i, f in enumerate(landed.schema.fields, 1)])


PROFILE_LANDED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values FROM readings_landed"
    for i, (c, t) in enumerate(
        [("ingest_seq", "bigint"), ("file_name", "string"), ("station_id", "string"), ("measure_id", "string"),
         ("parameter", "string"), ("unit_name", "string"), ("date_time", "string"), ("value", "string"),
         ("quality", "string"), ("landed_at", "timestamp")]
    )
)


def scan_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, distinct and extreme sequence numbers, landing span, stations."""
    landed = read_landed_readings(spark, data_dir)
    return landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingest_seq").alias("distinct_seq"),
        F.min("ingest_seq").alias("min_seq"),
        F.max("ingest_seq").alias("max_seq"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.count_distinct("station_id").alias("stations"),
    )


SCAN_LANDED_READINGS_SQL = """
SELECT file_name, count(*) AS rows, count(DISTINCT ingest_seq) AS distinct_seq, min(ingest_seq) AS min_seq,
       max(ingest_seq) AS max_seq, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT station_id) AS stations
FROM readings_landed GROUP BY file_name
"""


def recent_readings_per_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 newest readings of each measure over the landed archive, as the live endpoint returns them."""
    landed = read_landed_readings(spark, data_dir)
    one = keep_last_arrival(landed, key=("measure_id", "date_time"))
    timed = one.withColumn("_t", parse_reading_time("date_time")).where(F.col("_t").isNotNull())
    from pyspark.sql import Window

    w = Window.partitionBy("measure_id").orderBy(F.col("_t").desc(), F.col("ingest_seq").desc())
    return (
        timed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 10)
        .select("measure_id", "rank", "ingest_seq", "date_time", "value")
    )


RECENT_READINGS_PER_MEASURE_SQL = f"""
WITH one AS (
  SELECT * FROM readings_landed
  QUALIFY row_number() OVER (PARTITION BY measure_id, date_time ORDER BY ingest_seq DESC) = 1
),
timed AS (SELECT *, {parsed_time_sql('date_time')} AS t FROM one)
SELECT measure_id, CAST(rank AS INTEGER) AS rank, ingest_seq, date_time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY measure_id ORDER BY t DESC, ingest_seq DESC) AS rank
  FROM timed WHERE t IS NOT NULL)
WHERE rank <= 10
"""


# --- orderings of the flagship rows -------------------------------------------------


def _flagship_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_landed_readings(spark, data_dir)
    return clean_readings(raw, parameters=TARGET_PARAMETERS, per_series_limit=10)


def number_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship rows with their 0-based position in the stored order."""
    numbered = dense_positions(_flagship_rows(spark, data_dir), stored_order(), name="row_pos")
    return numbered.select(
        "row_pos", "ingest_seq", "station_id", "parameter", format_stored_time("date_time").alias("date_time"), "value"
    )


NUMBER_CLEAN_ROWS_SQL = f"""
WITH {clean_rows_cte("parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')")},
top AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter ORDER BY date_time DESC, ingest_seq) <= 10
)
SELECT row_number() OVER (ORDER BY station_id, parameter, date_time DESC, ingest_seq) - 1 AS row_pos,
       ingest_seq, station_id, parameter, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time, value
FROM top
"""


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship rows sorted by parameter, newest first, stably; the order as ``sort_pos``."""
    order = [F.col("parameter").asc_nulls_last(), F.col("date_time").desc(), F.col("ingest_seq").asc()]
    numbered = dense_positions(_flagship_rows(spark, data_dir), order, name="sort_pos")
    return numbered.select(
        "sort_pos", "ingest_seq", "station_id", "parameter", format_stored_time("date_time").alias("date_time"), "value"
    )


SORT_READINGS_SQL = f"""
WITH {clean_rows_cte("parameter IN ('DISSOLVED OXYGEN', 'CONDUCTIVITY')")},
top AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter ORDER BY date_time DESC, ingest_seq) <= 10
)
SELECT row_number() OVER (ORDER BY parameter NULLS LAST, date_time DESC, ingest_seq) - 1 AS sort_pos,
       ingest_seq, station_id, parameter, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time, value
FROM top
"""


def second_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that share a stored key because stored times keep whole seconds."""
    clean = lenient_clean(spark, data_dir, None).withColumn("stored", format_stored_time("date_time"))
    return (
        clean.groupBy("station_id", "parameter", F.col("stored").alias("date_time"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("date_time").alias("distinct_times"),
            F.max_by("ingest_seq", F.struct(F.col("date_time"), -F.col("ingest_seq"))).alias("winner_ingest_seq"),
        )
        .where(F.col("rows") > 1)
    )


SECOND_COLLISIONS_SQL = f"""
WITH {clean_rows_cte()}
SELECT station_id, parameter, strftime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time, count(*) AS rows,
       count(DISTINCT date_time) AS distinct_times,
       arg_max(ingest_seq, (date_time, -ingest_seq)) AS winner_ingest_seq
FROM clean GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


# --- approximate monitoring -----------------------------------------------------------


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter: exact reading count, approximate median and 95th percentile.

    ``percentile_approx`` merges partial sketches, so one hot parameter is
    aggregated map-side instead of in one task.
    """
    clean = finite(lenient_clean(spark, data_dir, None))
    return clean.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("value", [0.5, 0.95], 10000).alias("_q"),
    ).select("parameter", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_distinct_series_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: exact rows, approximate distinct stations and series."""
    landed = read_landed_readings(spark, data_dir)
    station = station_key("station_id")
    series = F.xxhash64(station, F.upper(F.trim("parameter")))
    return landed.groupBy(utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(station, 0.01).alias("stations"),
        F.approx_count_distinct(series, 0.01).alias("series"),
    )


# --- run planning ---------------------------------------------------------------------


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register station: raw rows, clean rows, and whether a run writes anything."""
    stations = read_station_updates(spark, data_dir).select(station_key("station_id").alias("station_id")).distinct()
    raw = read_landed_readings(spark, data_dir).groupBy(station_key("station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    clean = lenient_clean(spark, data_dir, None).groupBy("station_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    clean = clean.withColumnRenamed("station_id", "_clean_id")
    out = stations.join(raw, "station_id", "left").join(clean, F.lower("station_id") == F.col("_clean_id"), "left")
    raw_rows = F.coalesce("raw_rows", F.lit(0)).cast("long")
    return out.select(
        "station_id",
        raw_rows.alias("raw_rows"),
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        (raw_rows > 0).alias("writes"),
    )


EMPTY_INPUT_GUARD_SQL = f"""
WITH {clean_rows_cte()},
stations AS (SELECT DISTINCT upper(trim(station_id)) AS station_id FROM station_updates),
raw AS (SELECT upper(trim(station_id)) AS station_id, count(*) AS raw_rows FROM readings_landed GROUP BY 1),
cl AS (SELECT station_id AS clean_id, count(*) AS clean_rows FROM clean GROUP BY 1)
SELECT s.station_id, coalesce(r.raw_rows, 0) AS raw_rows, coalesce(c.clean_rows, 0) AS clean_rows,
       coalesce(r.raw_rows, 0) > 0 AS writes
FROM stations s LEFT JOIN raw r USING (station_id) LEFT JOIN cl c ON c.clean_id = lower(s.station_id)
"""


def stale_series(spark: SparkSession, data_dir: str, silence_hours: int = 24) -> DataFrame:
    """Series whose newest clean reading is more than ``silence_hours`` older than
    their station's latest landing: sensors that stopped while the station still reports.

    The wall-clock reading time is read as UTC; the station is the normalised
    station code of the clean rows.
    """
    landed = read_landed_readings(spark, data_dir)
    last_landing = landed.groupBy(normalize_text("station_id").alias("station_id")).agg(
        F.max("landed_at").alias("station_last_landed")
    )
    clean = lenient_clean(spark, data_dir, None)
    newest = clean.groupBy("station_id", "parameter").agg(F.max("date_time").alias("last_reading"))
    silent_micros = F.unix_micros("station_last_landed") - ntz_to_epoch_micros("last_reading")
    return (
        newest.join(last_landing, "station_id")
        .withColumn("silent_hours", silent_micros / F.lit(3600.0 * 1000000))
        .where(F.col("silent_hours") > silence_hours)
        .select("station_id", "parameter", "last_reading", "station_last_landed", "silent_hours")
    )


STALE_SERIES_SQL = f"""
WITH {clean_rows_cte()},
landing AS (SELECT {normalized_sql('station_id')} AS station_id, max(landed_at) AS station_last_landed
            FROM readings_landed GROUP BY 1),
newest AS (SELECT station_id, parameter, max(date_time) AS last_reading FROM clean GROUP BY 1, 2)
SELECT n.station_id, n.parameter, n.last_reading, l.station_last_landed,
       (epoch_us(l.station_last_landed) - epoch_us(n.last_reading)) / 3600000000.0 AS silent_hours
FROM newest n JOIN landing l USING (station_id)
WHERE (epoch_us(l.station_last_landed) - epoch_us(n.last_reading)) / 3600000000.0 > 24
"""


# --- quarantine ------------------------------------------------------------------------


def quarantine_invalid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landing into accepted and quarantined readings; the side of each, and why."""
    out_dir = f"{new_run_dir(spark, 'quarantine')}/readings"
    accepted, quarantined = split_readings(read_landed_readings(spark, data_dir), read_parameter_rules(spark, data_dir), out_dir)
    good = accepted.select("ingest_seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    return good.unionByName(quarantined.select("ingest_seq", F.lit(False).alias("accepted"), "reason"))


QUARANTINE_INVALID_READINGS_SQL = f"""
WITH typed AS (
  SELECT DISTINCT ON (ingest_seq) *, {parsed_time_sql('date_time')} AS t, {lenient_value_sql('value')} AS v,
         lower(coalesce(unit_name, '')) AS unit
  FROM readings_landed
),
judged AS (
  SELECT l.ingest_seq, any_value(l.parameter) AS parameter, any_value(t) AS t, any_value(v) AS v, count(r.parameter) AS rules,
         count_if(r.unit_name IS NULL OR lower(r.unit_name) = l.unit) AS units,
         count_if(l.v BETWEEN r.valid_min AND r.valid_max) AS ranges
  FROM typed l LEFT JOIN parameter_rules r ON {normalized_sql('r.parameter')} = {normalized_sql('l.parameter')}
  GROUP BY l.ingest_seq
)
SELECT ingest_seq, reason IS NULL AS accepted, reason FROM (
  SELECT ingest_seq, CASE WHEN parameter IS NULL THEN 'no_parameter' WHEN t IS NULL THEN 'no_time' WHEN v IS NULL THEN 'no_value'
                          WHEN rules > 0 AND units = 0 THEN 'wrong_unit' WHEN rules > 0 AND ranges = 0 THEN 'out_of_range' END AS reason
  FROM judged)
"""
