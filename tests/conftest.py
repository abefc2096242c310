import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("meter_documents", "feed_messages", "towns", "flag_history", "score_history")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="lampyris-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    """A sort key: floats rounded coarsely, nulls first, NaN after numbers."""
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (1, float(f"{v:.{digits}g}"))
    if v is None:
        return (0, "")
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x, digits) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return (1, v)


def _plain(v):
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, tuple):
        return list(v)
    return v


def rows_of(records):
    rows = [tuple(_plain(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple(_norm(v) for v in r))


def same_value(a, b, rel=1e-9, abs_tol=1e-12):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, duck_cols):
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = rows_of([tuple(r) for r in spark_df.collect()])
    want = rows_of(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(same_value(x, y) for x, y in zip(g, w)), (g, w)
