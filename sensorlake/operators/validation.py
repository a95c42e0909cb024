"""Schema checks and column-name normalisation of reading frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

REQUIRED = ("station_id", "parameter", "date_time", "value")


def schema_problem(schema: T.StructType) -> str | None:
    """The first failed check, or None.

    In order: all four required columns present (``missing_columns``);
    ``value`` of an integer, decimal or floating type - booleans are not
    numeric (``value_not_numeric``); ``date_time`` a timestamp with or
    without zone (``time_not_timestamp``).  Extra columns pass.
    """
    names = set(schema.fieldNames())
    if any(c not in names for c in REQUIRED):
        return "missing_columns"
    if not isinstance(schema["value"].dataType, T.NumericType):
        return "value_not_numeric"
    if not isinstance(schema["date_time"].dataType, (T.TimestampType, T.TimestampNTZType)):
        return "time_not_timestamp"
    return None


def validate_schema(df: DataFrame) -> DataFrame:
    """Raise ``ValueError`` (missing columns) or ``TypeError`` (wrong types); return ``df``.

    Runs no Spark job: only the schema is inspected.
    """
    problem = schema_problem(df.schema)
    if problem == "missing_columns":
        missing = [c for c in REQUIRED if c not in df.columns]
        raise ValueError(f"missing required columns: {missing}")
    if problem == "value_not_numeric":
        raise TypeError("column 'value' must be numeric")
    if problem == "time_not_timestamp":
        raise TypeError("column 'date_time' must be a timestamp")
    return df


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case each column name and turn each space into ``_``.

    Refuses, before any row is read, names that collide after renaming.
    """
    renamed = [c.lower().replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, renamed):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*renamed)
