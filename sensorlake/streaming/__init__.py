"""Structured Streaming jobs over a landing folder of reading files.

Every job runs with a checkpoint location, so a stopped job restarts where
it left off, and writes through ``foreachBatch`` into folders committed per
micro-batch (or through the exactly-once file sink), so a retried batch is
never applied twice.
"""

from sensorlake.streaming.jobs import (
    first_arrivals,
    hourly_means,
    landed_to_facts,
    latest_per_series,
    read_landing,
)

__all__ = ["first_arrivals", "hourly_means", "landed_to_facts", "latest_per_series", "read_landing"]
