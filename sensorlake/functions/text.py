"""Text normalisation of identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(col: Column | str) -> Column:
    """Each U+0020 space becomes ``_``, then full Unicode lower case.

    Nothing is trimmed; tabs and other white space stay.  NULL stays NULL.
    Applying it twice equals applying it once.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.replace(c, F.lit(" "), F.lit("_")))


def station_key(col: Column | str) -> Column:
    """Station code as a register key: trimmed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
