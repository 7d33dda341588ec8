"""Each named query against its DuckDB SQL on the same feed tables.

The SQL files state what a query returns; the Spark plan must return the same
rows as a multiset, with doubles equal within a relative 1e-9.
"""

from __future__ import annotations

import inspect
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from transitlens.plans import audit, crowding, jobs, network, service
from transitlens.plans.oracle import oracle_queries
from transitlens.schema import FEED_TABLES

PLAN_MODULES = (audit, crowding, jobs, network, service)


def plan_function(name: str):
    for candidate in (f"{name}_query", name):
        for module in PLAN_MODULES:
            fn = getattr(module, candidate, None)
            if fn is not None and inspect.isfunction(fn) and fn.__module__ == module.__name__:
                return fn
    raise KeyError(name)


def _norm(value):
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)) or hasattr(value, "item"):
        return float(value)
    return value


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 6))
        if isinstance(v, tuple):
            return (2, str(v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame):
    assert list(got.columns) == list(want.columns)
    a = sorted((tuple(_norm(v) for v in row) for row in got.itertuples(index=False)), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in row) for row in want.itertuples(index=False)), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9), (ra, rb)
            else:
                assert va == vb, (ra, rb)


@pytest.fixture(scope="module")
def feed_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(feed_dir):
    con = duckdb.connect()
    for table in FEED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{feed_dir}/{table}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, duck, feed_dir, name):
    got = plan_function(name)(spark, feed_dir).toPandas()
    want = duck.execute(oracle_queries()[name]).df()
    assert_same_rows(got, want)
