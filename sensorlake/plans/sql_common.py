"""DuckDB reference SQL fragments shared by the jobs' reference queries.

These state the cleaning rules in plain SQL so tests can compare each Spark
job with an independent evaluation over the same tables.
"""

# Accepted reading-time text and its date and clock parts.
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)([Zz]|[+-]\d{2}:\d{2})?$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def parsed_time_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{TIME_PATTERN}') THEN TRY_CAST("
        f"regexp_extract({col}, '{TIME_PATTERN}', 1) || ' ' || regexp_extract({col}, '{TIME_PATTERN}', 2)"
        f" AS TIMESTAMP) END"
    )


def trimmed_sql(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def lenient_value_sql(col: str) -> str:
    t = trimmed_sql(col)
    return (
        f"CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN lower({t}) = 'infinity' THEN CAST('inf' AS DOUBLE) "
        f"WHEN lower({t}) = '-infinity' THEN CAST('-inf' AS DOUBLE) END"
    )


def normalized_sql(col: str) -> str:
    return f"lower(replace({col}, ' ', '_'))"


def clean_rows_cte(where: str = "TRUE") -> str:
    """CTEs ``dedup`` and ``clean``: every clean row, before the per-series cut."""
    return f"""
dedup AS (
  SELECT * FROM readings_landed WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY station_id, parameter, date_time ORDER BY ingest_seq DESC) = 1
),
typed AS (
  SELECT ingest_seq, {normalized_sql('station_id')} AS station_id, {normalized_sql('parameter')} AS parameter,
         {parsed_time_sql('date_time')} AS date_time, {lenient_value_sql('value')} AS value
  FROM dedup
),
clean AS (
  SELECT * FROM typed
  WHERE date_time IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND parameter IS NOT NULL
)"""


def response_reason_sql(status: str = "status", body: str = "body") -> str:
    """Failure reason of a logged response; NULL when usable."""
    return (
        f"CASE WHEN {status} IS NULL THEN 'timeout' WHEN {status} <> 200 THEN 'http_error' "
        f"WHEN {body} IS NULL OR NOT json_valid({body}) THEN 'malformed' "
        f"WHEN json_type({body}) <> 'OBJECT' OR json_type({body}, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items' END"
    )


def catalog_items_cte() -> str:
    """CTE ``catalog_items``: one row per item of each usable catalog response."""
    return f"""
usable_catalogs AS (SELECT * FROM measure_responses WHERE ({response_reason_sql()}) IS NULL),
catalog_pos AS (
  SELECT *, unnest(generate_series(0, CAST(json_array_length(body, '$.items') AS BIGINT) - 1)) AS item_pos
  FROM usable_catalogs
),
catalog_items AS (
  SELECT request_id, requested_at, station_id, CAST(item_pos AS INTEGER) AS item_pos,
         json_extract(body, '$.items[' || item_pos || ']') ->> '@id' AS measure_id,
         json_extract(body, '$.items[' || item_pos || ']') ->> 'parameter' AS parameter,
         json_extract(body, '$.items[' || item_pos || ']') ->> 'unitName' AS unit_name,
         json_extract(body, '$.items[' || item_pos || '].station') ->> 'label' AS station_name
  FROM catalog_pos
)"""


def latest_catalog_cte() -> str:
    """CTE ``latest_catalog`` (needs ``catalog_items_cte``): each station's newest usable catalog."""
    return """
newest_catalog AS (
  SELECT upper(station_id) AS station_key, request_id FROM usable_catalogs
  QUALIFY row_number() OVER (PARTITION BY upper(station_id) ORDER BY requested_at DESC, request_id DESC) = 1
),
latest_catalog AS (
  SELECT n.station_key AS station_id, c.item_pos, c.request_id, c.measure_id, c.parameter, c.unit_name, c.station_name
  FROM newest_catalog n JOIN catalog_items c USING (request_id)
)"""
