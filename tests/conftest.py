"""Shared fixtures: one local Spark session and the folders of sample tables.

``TEST_DATA_DIR`` names the folder that holds the sample table folders
(``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``); it has no default.
"""

from __future__ import annotations

import collections
import datetime
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from enrichgate.session import local_session


def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sample tables")
    return folder


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="enrichgate-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="enrichgate-tests-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_dir(), "odd")


def norm(v):
    """A comparable form of one cell: numbers as 9-digit floats, NA as None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray | list | tuple):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | float | np.integer | np.floating):
        v = float(v)
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def row_bag(pdf: pd.DataFrame, columns) -> collections.Counter:
    bag = collections.Counter()
    for r in pdf[list(columns)].itertuples(index=False):
        bag[tuple(norm(x) for x in r)] += 1
    return bag


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con
