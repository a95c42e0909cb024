"""DataFrame -> DataFrame building blocks."""

from sensorlake.operators.cleaning import (
    TARGET_PARAMETERS,
    all_clean_readings,
    clean_readings,
    select_parameters,
    type_readings,
)
from sensorlake.operators.dedup import distinct_arrivals, keep_first_arrival, keep_last_arrival
from sensorlake.operators.ranking import stored_order, dense_positions, latest_per_group

__all__ = [
    "stored_order",
    "TARGET_PARAMETERS",
    "all_clean_readings",
    "clean_readings",
    "dense_positions",
    "distinct_arrivals",
    "keep_first_arrival",
    "keep_last_arrival",
    "latest_per_group",
    "select_parameters",
    "type_readings",
]
