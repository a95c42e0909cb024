"""sensorlake: Spark jobs that ingest, clean and warehouse monitoring-station readings.

Stations have measures (one parameter in one unit each) and measures have
readings.  The package turns landed reading files and logged API responses
into clean, typed time series and loads them into an idempotent Parquet star
schema (a ``stations`` dimension and a ``measurements`` fact table).

Layout:

* ``functions``  - column expressions (time parsing, number parsing, text
  normalisation, URL building).  All run inside the JVM.
* ``sources``    - readers with fixed schemas, and JSON response unnesting.
* ``operators``  - DataFrame -> DataFrame building blocks (dedup, cleaning
  chain, per-series top-N, dense ordering positions, checks, reports).
* ``sinks``      - CSV snapshots.
* ``warehouse``  - the star schema: versioned dimension, append-only fact
  batches with commit markers, first-write-wins inserts.
* ``plans``      - complete jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
