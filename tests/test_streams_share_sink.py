"""Several streams may write to one sink: none of their rows is lost."""

import datetime as dt

import pytest

from sensorlake import schemas
from sensorlake.streaming.jobs import first_arrivals, landed_to_facts, latest_per_series
from sensorlake.warehouse import Warehouse


def landing(spark, path, seq, hour):
    # Made-up reading.
    row = (seq, "f.csv", f"T{seq}", "m", "PH", None, f"2026-01-01T{hour:02d}:00:00", "7.5", "Good", dt.datetime(2026, 1, 2))
    spark.createDataFrame([row], schemas.LANDED_READINGS).write.parquet(path)
    return path


@pytest.mark.parametrize("job", [first_arrivals, latest_per_series, landed_to_facts])
def test_two_streams_and_their_restarts(spark, tmp_path, job):
    sink = str(tmp_path / "out")
    if job is landed_to_facts:
        sink = Warehouse(spark, sink)
    for _ in range(2):
        for n in (1, 2):
            path = tmp_path / f"in{n}"
            if not path.exists():
                landing(spark, str(path), n, n)
            found = job(spark, str(path), sink, str(tmp_path / f"checkpoint{n}"))
    assert sorted(r["station_id"].lower() for r in found.collect()) == ["t1", "t2"]
