"""Reading-value text -> double.

A number is text that, trimmed of white space, is a decimal with optional
sign, optional fraction and optional exponent.  ``NaN``, ``Infinity`` and
``-Infinity`` (any case) are the special doubles.  The lenient rule treats
NaN as missing; the strict rule fails the job on any other text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


# Text made only of the characters that a decimal number may contain.  It is a
# decimal exactly when Java's double parser accepts it (no suffix, hex,
# Infinity or NaN forms can be spelled with them).
DECIMAL_CHARS = r"^[0-9+\-.eE]+\z"
WHITE_SPACE = " \t\n\r\f\u000b"


def _trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE))


def _only_decimal_chars(t: Column) -> Column:
    return t.rlike(DECIMAL_CHARS)


def _decimal(t: Column) -> Column:
    """The number of trimmed text that is a decimal, else NULL."""
    return F.when(_only_decimal_chars(t), t.try_cast("double"))


def parse_decimal(col: Column | str) -> Column:
    """Text -> double when, trimmed, it is a decimal number; NULL otherwise (no NaN or Infinity)."""
    return _decimal(_trimmed(col))


def parse_number_text(col: Column | str) -> Column:
    """Text -> double for decimals, NaN and +-Infinity; NULL for anything else.

    Spark's cast reads ``infinity``, ``-infinity`` and ``nan`` in any case, so
    one cast serves both forms once the text is known to be one of them.
    """
    t = _trimmed(col)
    special = F.lower(t).isin("infinity", "-infinity", "nan")
    return F.when(_only_decimal_chars(t) | special, t.try_cast("double"))


def is_strict_number(col: Column | str) -> Column:
    """True when the text is a decimal, NaN or +-Infinity (any case)."""
    return F.coalesce(parse_number_text(col).isNotNull(), F.lit(False))


def is_lenient_number(col: Column | str) -> Column:
    """True when the text is a decimal or +-Infinity; NaN and junk are missing."""
    v = parse_number_text(col)
    return F.coalesce(v.isNotNull() & ~F.isnan(v), F.lit(False))


def parse_lenient_value(col: Column | str) -> Column:
    """Text -> double; anything that is not a decimal or +-Infinity is NULL."""
    v = parse_number_text(col)
    return F.when(~F.isnan(v), v)


def parse_strict_value(col: Column | str, has_time: Column) -> Column:
    """Text -> double, raising when a row with a time holds text that is not a number.

    NULL text gives NULL.  NaN parses (it is dropped later as missing).
    """
    c = F.col(col) if isinstance(col, str) else col
    v = parse_number_text(c)
    bad = c.isNotNull() & v.isNull() & has_time
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit("value is not a number: "), c)).cast("double"),
    ).otherwise(v)
