"""Estimates stay within their promised error, and request addresses are encoded."""

import math
from urllib.parse import quote_plus

import numpy as np
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans.catalog import request_urls
from sensorlake.plans.reports import approx_distinct_series_per_day, approx_value_quantiles, finite, lenient_clean


def test_quantiles_are_values_of_nearly_the_right_rank(utc, data_root):
    path = f"{data_root}/sf0.01"
    clean = finite(lenient_clean(utc, path, None)).select("parameter", "value").toPandas()
    found = approx_value_quantiles(utc, path).collect()
    assert {r["parameter"] for r in found} == set(clean["parameter"])
    for r in found:
        values = np.sort(clean.loc[clean["parameter"] == r["parameter"], "value"].to_numpy())
        assert r["readings"] == len(values)
        for q, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            first, last = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            assert first <= last
            assert first - 0.01 * len(values) <= math.ceil(q * len(values)) <= last + 0.01 * len(values)


def test_distinct_counts_are_within_five_percent(utc, data_root):
    path = f"{data_root}/sf0.01"
    station, parameter = F.upper(F.trim("station_id")), F.coalesce(F.upper(F.trim("parameter")), F.lit("<none>"))
    exact = utc.read.parquet(f"{path}/readings_landed.parquet").groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_distinct(station).alias("stations"), F.count_distinct(station, parameter).alias("series")
    )
    exact = {r["day"]: r for r in exact.collect()}
    found = approx_distinct_series_per_day(utc, path).collect()
    assert {r["day"]: r["rows"] for r in found} == {day: r["rows"] for day, r in exact.items()}
    assert all(abs(r[c] - exact[r["day"]][c]) <= 0.05 * exact[r["day"]][c] for r in found for c in ("stations", "series"))


def test_request_addresses(spark, tmp_path):
    # Made-up station codes with characters that need encoding.
    stations = ["a b", "A B", "é&1", "x/y?z"]
    body = '{"items": [{"@id": "http://m.test/1"}, {"@id": "http://m.test/1"}, {"parameter": "PH"}]}'
    rows = [(i, s, "u", None, 200, body, None, 1) for i, s in enumerate(stations)] + [(9, "A B", "u", None, 500, None, None, 1)]
    spark.createDataFrame(rows, schemas.MEASURE_RESPONSES).write.parquet(str(tmp_path / "measure_responses.parquet"))
    base = "https://hydro-api.example/hydrology"
    expected = [("catalog", s, f"{base}/id/measures?station={quote_plus(s)}") for s in {s.upper() for s in stations}]
    expected.append(("readings", "http://m.test/1", "http://m.test/1/readings.json?_limit=10&_sort=-dateTime"))
    assert sorted(tuple(r) for r in request_urls(spark, str(tmp_path)).collect()) == sorted(expected)
