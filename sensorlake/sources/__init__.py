"""Readers with fixed schemas, and unnesting of logged API responses."""

from sensorlake.sources.landed import read_landed_readings, read_table
from sensorlake.sources.responses import (
    catalog_items,
    classify_responses,
    read_measure_responses,
    read_reading_responses,
    reading_items,
)

__all__ = [
    "catalog_items",
    "classify_responses",
    "read_landed_readings",
    "read_measure_responses",
    "read_reading_responses",
    "read_table",
    "reading_items",
]
