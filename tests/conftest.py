import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    # Tests keep their checkpoints in a fresh scratch folder of their own.
    checkpoints = tempfile.mkdtemp(prefix="progmon-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("progmon-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def same_rows(left, right, ordered=False, rel=1e-9):
    """Compare two lists of tuples as multisets (or in order), doubles with a tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    a = list(left) if ordered else sorted(left, key=_key)
    b = list(right) if ordered else sorted(right, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, f"{x} != {y}"
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"
