"""Each report against its DuckDB reference SQL over the same feed tables."""

import decimal
import math

import duckdb
import pytest

from dispatchlake.operators.reference_sql import available, reference_sql
from dispatchlake.plans import reporting, runs

FEEDS = ["driver_feed", "order_feed", "status_feed", "status_lines", "landing_files"]


def report(name):
    return getattr(reporting, name, None) or getattr(runs, name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v)
    return v


def _rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(reference_sql(name))
    want_cols = [d[0] for d in con.description]
    want_rows = _rows(want.fetchall())
    got = report(name)(spark, folder)
    assert got.columns == want_cols
    got_rows = _rows(got.collect())
    assert got_rows == want_rows
