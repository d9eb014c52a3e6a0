import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="movegraph-test-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("movegraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(scratch)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except Exception:
            return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df_or_rows, columns):
    """Normalised tuples (times as UTC text, floats kept) for multiset checks."""
    out = []
    for r in df_or_rows:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=_sort_key)


def _sort_key(row):
    # Floats are rounded coarsely for ordering only; equality is checked with a tolerance.
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _same(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def assert_same_rows(spark_rows, ref_rows, columns):
    a = rows_of(spark_rows, columns)
    b = rows_of(ref_rows, columns)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(u, v) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
