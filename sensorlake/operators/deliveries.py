"""Deliveries with headers of their own, brought to one set of columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from sensorlake.operators.cleaning import RAW_COLUMNS
from sensorlake.operators.validation import normalize_column_names


def accept_deliveries(deliveries: Mapping[str, DataFrame]) -> tuple[DataFrame | None, dict[str, str]]:
    """(rows, refused): the raw rows of all usable deliveries, and why others were refused.

    Headers are normalised (``Station ID`` is ``station_id``) and columns matched
    by name, whatever their order.  A delivery that lacks a required column, or
    has two of one name, is refused whole, before any of its rows is read.  Rows
    are None when every delivery is refused.
    """
    usable, refused = [], {}
    for name, delivery in deliveries.items():
        try:
            named = normalize_column_names(delivery)
        except ValueError as problem:
            refused[name] = str(problem)
            continue
        if missing := [c for c in RAW_COLUMNS if c not in named.columns]:
            refused[name] = "missing " + ", ".join(missing)
        else:
            usable.append(named.select(*RAW_COLUMNS))
    return (reduce(DataFrame.unionByName, usable) if usable else None), refused
