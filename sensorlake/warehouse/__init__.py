"""The star schema and its loads."""

from sensorlake.warehouse.load import (
    LoadResult,
    append_new_facts,
    insert_new_facts,
    load_star_schema,
    stations_for_load,
    upsert_stations,
)
from sensorlake.warehouse.merge import compact_facts, merge_corrections
from sensorlake.warehouse.store import Warehouse

__all__ = [
    "LoadResult",
    "Warehouse",
    "append_new_facts",
    "compact_facts",
    "insert_new_facts",
    "load_star_schema",
    "merge_corrections",
    "stations_for_load",
    "upsert_stations",
]
