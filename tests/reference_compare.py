"""Order-insensitive comparison of a job's rows with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "readings_landed", "reading_responses", "measure_responses", "station_updates",
    "station_dim", "measurement_facts", "parameter_rules", "events", "customer",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, date_cols: set[int] = frozenset()) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        vals = [_norm(v) for v in rec]
        for i in date_cols:
            if isinstance(vals[i], str):
                vals[i] = vals[i][:10]
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple(str(x) for x in r))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    rel = con.sql(sql)
    got = pd.DataFrame([tuple(r) for r in spark_df.collect()], columns=spark_df.columns, dtype=object)
    exp = pd.DataFrame(rel.fetchall(), columns=rel.columns, dtype=object)
    if list(got.columns) != list(exp.columns):
        return False, f"columns {list(got.columns)} != {list(exp.columns)}"
    dates = {i for i, f in enumerate(spark_df.schema.fields) if f.dataType.simpleString() == "date"}
    a, b = rows_of(got, dates), rows_of(exp, dates)
    if len(a) != len(b):
        return False, f"rows {len(a)} != {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    if diffs:
        return False, f"{len(diffs)} differing rows, first {diffs[0]}"
    return True, f"{len(a)} rows"
