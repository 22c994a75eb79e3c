"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import json
import os
import re

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    return v


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object:
            out[c] = out[c].map(_plain)
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                atol: float = 1e-12) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows: {len(actual)} vs {len(expected)}"
    a, e = _normal(actual), _normal(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    others = [c for c in a.columns if c not in floats]
    def key(df):
        cols = others + floats
        return df.assign(**{c: df[c].astype("float64").round(6) for c in floats}) \
            .sort_values(cols, na_position="first", kind="mergesort", key=None).index
    a = a.loc[key(a)].reset_index(drop=True)
    e = e.loc[key(e)].reset_index(drop=True)
    for c in others:
        av, ev = a[c].tolist(), e[c].tolist()
        bad = [i for i, (x, y) in enumerate(zip(av, ev)) if not (x == y or (x is None and y is None)
               or (isinstance(x, float) and isinstance(y, float) and np.isnan(x) and np.isnan(y)))]
        assert not bad, f"column {c} differs at {len(bad)} rows, e.g. {av[bad[0]]!r} vs {ev[bad[0]]!r}"
    for c in floats:
        x, y = a[c].astype("float64").to_numpy(), e[c].astype("float64").to_numpy()
        ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        assert ok.all(), f"column {c} differs at {int((~ok).sum())} rows, e.g. {x[~ok][:3]} vs {y[~ok][:3]}"


def compare_with_sql(spark_df, sql: str, root: str, **tol) -> None:
    expected = duck(root).execute(sql).df()
    actual = spark_df.toPandas()
    expected = expected.astype({c: actual[c].dtype for c in actual.columns
                                if c in expected.columns and actual[c].dtype.kind in "iu"
                                and expected[c].dtype.kind in "iu"})
    assert_same(actual, expected, **tol)


def feed_events(root: str) -> set[tuple[str, str, str, int]]:
    """The distinct valid events (user, item, kind, ms) of the feed table, parsed in plain Python."""
    out = set()
    for row in pq.read_table(os.path.join(root, "feed_events.parquet")).to_pylist():
        event = json_object(row["line"])
        if event is None:
            continue
        user, item, ts = event.get("deviceId"), event.get("newsid"), event.get("ts")
        ts = str(ts) if isinstance(ts, int) and not isinstance(ts, bool) else ts
        if all(isinstance(x, str) and x for x in (user, item, ts)) and re.fullmatch("[0-9]+", ts):
            out.add((user, item, row["kind"], int(ts)))
    return out


def item_values(root: str, field: str) -> dict[str, set[str]]:
    """The distinct elements of an array field of every content item."""
    out: dict[str, set[str]] = {}
    for line in pq.read_table(os.path.join(root, "content_items.parquet")).column("line").to_pylist():
        item = json_object(line)
        if item and isinstance(item.get("id"), str):
            out.setdefault(item["id"], set()).update(x for x in item.get(field) or [] if isinstance(x, str))
    return out


def json_object(line: str) -> dict | None:
    try:
        value = json.loads(line.rstrip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
