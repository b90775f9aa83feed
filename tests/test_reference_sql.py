"""The Spark jobs against reference SQL run in DuckDB over the same tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from beatwise.plans import publishing, queries, streaming_jobs, training_jobs
from beatwise.plans.reference_sql import reference_sql

TABLES = ["ekg_records", "beat_lines", "centre_sets", "run_configs"]
MODULES = [queries, training_jobs, publishing, streaming_jobs]


def job(name):
    if name == "stream_source":
        return streaming_jobs.stream_source_rows
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = connect(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, folder, duck, name):
    tables = folder
    cursor = duck.execute(reference_sql()[name])
    columns = [d[0] for d in cursor.description]
    expected = sorted((tuple(norm(v) for v in row) for row in cursor.fetchall()), key=sort_key)
    df = job(name)(spark, tables)
    assert df.columns == columns
    got = sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=sort_key)
    assert expected
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert close(g, e), (g, e)


def sort_key(row):
    """Order rows by their values, floats coarsened so tiny differences keep the order."""
    return tuple(coarse(v) for v in row)


def coarse(value):
    if isinstance(value, float):
        return (1, round(value, 4))
    if isinstance(value, tuple):
        return (2, tuple(coarse(v) for v in value))
    return (0, "") if value is None else (1, value) if isinstance(value, (int, bool)) else (3, str(value))


def close(a, b):
    """Equal, with doubles allowed to differ in the last digits of summation order."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b
