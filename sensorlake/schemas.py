"""Fixed schemas of every table the jobs read or write.  Nothing is inferred."""

from pyspark.sql import types as T

LANDED_READINGS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("measure_id", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("quality", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

READING_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("measure_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

MEASURE_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)

STATION_UPDATES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("river_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PARAMETER_RULES = T.StructType(
    [
        T.StructField("parameter", T.StringType()),
        T.StructField("unit_name", T.StringType()),
        T.StructField("valid_min", T.DoubleType()),
        T.StructField("valid_max", T.DoubleType()),
    ]
)

# Star schema.  ``value`` is a 64-bit double; the stored time is text
# ``YYYY-MM-DD HH:MM:SS``.
STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
    ]
)

MEASUREMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Stored facts whose value a later reading replaced.
REPLACED_VALUES = T.StructType([*MEASUREMENTS.fields, T.StructField("new_value", T.DoubleType())])

# The four columns the cleaning chain works on, plus the arrival order.
RAW_READINGS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CLEAN_READINGS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Fields of a measure-catalog response item that the jobs use; other fields
# are ignored.
CATALOG_ITEM = T.StructType(
    [
        T.StructField("@id", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("unitName", T.StringType()),
        T.StructField(
            "station",
            T.StructType([T.StructField("label", T.StringType())]),
        ),
    ]
)

# Fields of a recent-readings response item that the jobs use.
READING_ITEM = T.StructType(
    [
        T.StructField("dateTime", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)
