"""The cleaning chain: raw readings -> typed, deduplicated, normalised readings.

Steps, in order:

1. optional exact parameter filter (case and spaces count);
2. keep the last-arrived row per raw ``(station_id, parameter, date_time)``
   text, NULL equal to NULL - so a later correction with a missing value
   erases an earlier good one;
3. normalise ``station_id`` and ``parameter`` (space -> ``_``, lower case);
4. parse the time (ISO-style wall clock, else NULL);
5. parse the value: leniently (junk is missing) or strictly (junk in a row
   with a time fails the job);
6. drop rows without a time, a number or a parameter; NaN is missing,
   infinities stay;
7. optionally keep the newest N per normalised series.

Output: ``ingest_seq, station_id, parameter, date_time TIMESTAMP_NTZ, value DOUBLE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import (
    normalize_text,
    parse_lenient_value,
    parse_reading_time,
    parse_strict_value,
)
from sensorlake.operators.dedup import FACT_HASH, RAW_KEY, dealt_by_fact, keep_last_arrival
from sensorlake.operators.ranking import latest_per_group
from sensorlake.operators.validation import normalize_column_names

TARGET_PARAMETERS = ("DISSOLVED OXYGEN", "CONDUCTIVITY")
SERIES = ("station_id", "parameter")
RAW_COLUMNS = ("ingest_seq", "station_id", "parameter", "date_time", "value")


def select_parameters(df: DataFrame, parameters: Sequence[str] = TARGET_PARAMETERS) -> DataFrame:
    """Rows whose parameter equals one of ``parameters`` exactly; NULL is dropped."""
    return df.where(F.col("parameter").isin(list(parameters)))


def type_readings(df: DataFrame, strict: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Normalise ids, parse time and value, and drop rows lacking any of them.

    ``carry`` names extra columns passed through unchanged.
    """
    parsed_time = parse_reading_time("date_time")
    if strict:
        value = parse_strict_value("value", parsed_time.isNotNull())
    else:
        value = parse_lenient_value("value")
    typed = df.select(
        F.col("ingest_seq"),
        normalize_text("station_id").alias("station_id"),
        normalize_text("parameter").alias("parameter"),
        parsed_time.alias("date_time"),
        value.alias("value"),
        *carry,
    )
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    named = F.col("parameter").isNotNull()
    if strict:
        # The value is looked at first, so that bad text fails the run in rows
        # without a parameter too.
        named = F.when(usable, named)
    return typed.where(
        F.col("date_time").isNotNull()
        & usable
        & named
    )


def _raw_rows(raw: DataFrame) -> DataFrame:
    raw = normalize_column_names(raw)
    if missing := [c for c in RAW_COLUMNS if c not in raw.columns]:
        raise ValueError(f"missing required columns: {missing}")
    return raw.select(*RAW_COLUMNS)


def clean_readings(
    raw: DataFrame,
    *,
    strict: bool = False,
    parameters: Sequence[str] | None = None,
    per_series_limit: int | None = 10,
    series: Sequence[str] = SERIES,
) -> DataFrame:
    """Run the whole chain over raw rows with ``ingest_seq, station_id, parameter, date_time, value`` text.

    Headers may be spelled ``Station ID`` and the like; a missing column
    fails before any row is read.
    """
    rows = _raw_rows(raw)
    if parameters is not None:
        rows = select_parameters(rows, parameters)
    typed = type_readings(keep_last_arrival(rows), strict=strict)
    if per_series_limit is None:
        return typed
    return latest_per_group(typed, series, per_series_limit)


def all_clean_readings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Every clean row: the chain without the per-series cut."""
    return clean_readings(raw, strict=strict, per_series_limit=None)


def clean_readings_to_load(raw: DataFrame) -> DataFrame:
    """:func:`all_clean_readings`, lying as a load into the fact table needs them, with ``FACT_HASH``."""
    rows = keep_last_arrival(dealt_by_fact(_raw_rows(raw)), key=(FACT_HASH, *RAW_KEY))
    return type_readings(rows, carry=(FACT_HASH,))
