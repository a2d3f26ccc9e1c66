import math
import os
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Row, SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pairloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pairloom-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def norm(value, digits=9):
    """A hashable, tolerance-rounded form of a result value."""
    if isinstance(value, Row):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0 or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _coarse(value):
    """The value with every float replaced by a marker: rows are matched on this first."""
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    if isinstance(value, float):
        return "<float>"
    return value


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def compare_rows(got_rows, want_rows, rel=1e-9):
    """(missing, extra): expected rows without a match within tolerance, and unmatched result rows."""
    got = [norm(tuple(r), 17) for r in got_rows]
    want = [norm(tuple(r), 17) for r in want_rows]
    pool = {}
    for g in got:
        pool.setdefault(_coarse(g), []).append(g)
    missing = []
    for w in want:
        bucket = pool.get(_coarse(w), [])
        for i, g in enumerate(bucket):
            if _close(g, w, rel):
                bucket.pop(i)
                break
        else:
            missing.append(w)
    extra = [g for bucket in pool.values() for g in bucket]
    return missing, extra
