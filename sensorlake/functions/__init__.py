"""Column expressions shared by the jobs.  Each returns a ``Column`` and runs in the JVM."""

from sensorlake.functions.text import normalize_text, station_key
from sensorlake.functions.times import (
    format_stored_time,
    format_snapshot_time,
    ntz_to_epoch_micros,
    parse_reading_time,
    utc_date,
)
from sensorlake.functions.values import (
    is_lenient_number,
    is_strict_number,
    parse_lenient_value,
    parse_number_text,
    parse_strict_value,
)

__all__ = [
    "format_snapshot_time",
    "format_stored_time",
    "is_lenient_number",
    "is_strict_number",
    "normalize_text",
    "ntz_to_epoch_micros",
    "parse_lenient_value",
    "parse_number_text",
    "parse_reading_time",
    "parse_strict_value",
    "station_key",
    "utc_date",
]
