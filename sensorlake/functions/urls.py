"""Request URLs of the monitoring API."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://hydro-api.example/hydrology"


def catalog_url(station: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """``{base}/id/measures?station=...`` with the station form-encoded."""
    return F.concat(F.lit(f"{base_url}/id/measures?station="), F.url_encode(station))


def readings_url(measure_id: Column, limit: int = 10) -> Column:
    """Newest ``limit`` readings of a measure, newest first."""
    return F.concat(measure_id, F.lit(f"/readings.json?_limit={limit}&_sort=-dateTime"))
