"""Reading-time parsing and formatting, independent of the session time zone.

Reading times arrive as ISO-style wall-clock text.  Accepted text is a
four-digit year, ``-``, two-digit month, ``-``, two-digit day, then ``T``,
``t`` or one space, then ``HH:MM:SS``, optionally ``.`` and 1 to 6 digits,
optionally ``Z``, ``z`` or a ``+HH:MM``/``-HH:MM`` offset.  The offset is
ignored: the written wall clock is kept.  Anything else, impossible calendar
dates included, parses to NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date part, separator, clock part with optional fraction, optional offset.
READING_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)([Zz]|[+-]\d{2}:\d{2})?\z"
)
# The usual layout, which a cast reads as it stands.
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_reading_time(col: Column | str) -> Column:
    """Text -> TIMESTAMP_NTZ (wall clock), NULL when the text is not accepted.

    One regular-expression test checks the layout; the offset is then cut
    off by position (the layout is known) and the wall clock cast, which
    rejects impossible dates such as 30 February.  Times without fraction and
    offset, nearly all, skip the cutting, which costs more than the rest.
    """
    c = _col(col)
    n = F.length(c)
    offset_len = (
        F.when(F.substring(c, -1, 1).isin("Z", "z"), F.lit(1))
        .when(F.substring(c, -6, 1).isin("+", "-"), F.lit(6))
        .otherwise(F.lit(0))
    )
    wall = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, F.lit(12), n - 11 - offset_len))
    plain = F.when(c.rlike(PLAIN_TIME_PATTERN), c.try_cast("timestamp_ntz"))
    return plain.when(c.rlike(READING_TIME_PATTERN), wall.try_cast("timestamp_ntz"))


def _second_micros(ts: Column) -> Column:
    """Microseconds within the minute (seconds with fraction x 1e6)."""
    return (F.extract(F.lit("SECOND"), ts) * F.lit(1000000)).cast("long")


def format_stored_time(col: Column | str) -> Column:
    """TIMESTAMP_NTZ -> ``YYYY-MM-DD HH:MM:SS``, fraction cut (not rounded).

    A cast to text never consults the session zone, unlike ``date_format``.
    """
    return F.substring(_col(col).cast("string"), 1, 19)


def format_snapshot_time(col: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.`` and six digits when there is a fraction."""
    c = _col(col)
    frac = _second_micros(c) % F.lit(1000000)
    return F.concat(
        format_stored_time(c),
        F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )


def ntz_to_epoch_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC."""
    c = _col(col)
    days = F.unix_date(F.to_date(c)).cast("long")
    minutes = F.hour(c).cast("long") * 60 + F.minute(c).cast("long")
    return (days * 1440 + minutes) * 60000000 + _second_micros(c)


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP instant, whatever the session zone."""
    seconds = F.unix_seconds(_col(col))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
