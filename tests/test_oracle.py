"""Each job with reference SQL equals DuckDB's answer on the sf0.01 tables (order-insensitive)."""

from __future__ import annotations

import pytest

from conftest import as_multiset
from meterline.plans import capacity, exports, landing, loads, quality, reports, versions
from meterline.plans.duckdb_sql import REFERENCE_SQL

MODULES = (reports, quality, landing, loads, exports, versions, capacity)


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, tables, duck, name):
    got = _job(name)(spark, tables)
    expected = duck.execute(REFERENCE_SQL[name])
    columns = [d[0] for d in expected.description]
    assert got.columns == columns
    assert as_multiset(got.collect()) == as_multiset(expected.fetchall())


def test_ordered_reports_keep_their_order(spark, tables, duck):
    for name in ("shared_trips_by_borough", "trip_time_by_base"):
        got = [tuple(r) for r in _job(name)(spark, tables).collect()]
        expected = duck.execute(REFERENCE_SQL[name]).fetchall()
        assert [r[:2] for r in got] == [tuple(r[:2]) for r in expected]


def test_three_month_facts_and_report_match_sql(spark, tables, duck):
    from meterline.feeds import GREEN, YELLOW
    from meterline.operators.reports import shared_trips_by_borough
    from meterline.plans.duckdb_sql import SHARED_TRIPS_BY_BOROUGH_ALL_MONTHS_SQL, YELLOW_FACT_ALL_MONTHS_SQL
    from meterline.plans.facts import LANDED_MONTHS, enriched_fhv, feed_fact, zones_dimension

    facts = feed_fact(spark, tables, YELLOW, LANDED_MONTHS)
    assert as_multiset(facts.collect()) == as_multiset(duck.execute(YELLOW_FACT_ALL_MONTHS_SQL).fetchall())
    report = shared_trips_by_borough(
        zones_dimension(spark, tables),
        feed_fact(spark, tables, GREEN, LANDED_MONTHS),
        facts,
        enriched_fhv(spark, tables, LANDED_MONTHS),
    )
    assert [tuple(r) for r in report.collect()] == [tuple(r) for r in duck.execute(SHARED_TRIPS_BY_BOROUGH_ALL_MONTHS_SQL).fetchall()]


@pytest.fixture(scope="module")
def odd_tables(data_root):
    import os

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    import glob
    import os

    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for path in glob.glob(os.path.join(odd_tables, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_tables, odd_duck, name):
    got = _job(name)(spark, odd_tables)
    assert as_multiset(got.collect()) == as_multiset(odd_duck.execute(REFERENCE_SQL[name]).fetchall())
