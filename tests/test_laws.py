"""Jobs without one exact answer, checked on the sf0.01 tables by their laws and by brute force."""

from __future__ import annotations

import math

import numpy as np

from meterline.plans import landing, reports
from meterline.plans.duckdb_sql import FHV_ENRICHED_TRIPS_SQL, MONTH, facts_cte


def test_quarantine_readback_accounts_for_rejected_lines(spark, tables, duck):
    rejects = landing.quarantine_readback(spark, tables).collect()
    accepted = landing.lookup_json_quarantine(spark, tables).count()
    non_blank = duck.execute(
        "SELECT line FROM lookup_lines WHERE file_name = 'rate_codes.json' AND NOT regexp_matches(line, '^\\s*$')"
    ).fetchall()
    assert len(rejects) == len(non_blank) - accepted
    assert all(r.source_path == "rate_codes.json" and r.reason for r in rejects)
    assert {r.raw_record for r in rejects} <= {row[0] for row in non_blank}


def test_quantiles_within_one_percent_rank(spark, tables, duck):
    got = {r.Borough: r for r in reports.trip_time_quantiles_by_borough(spark, tables).collect()}
    rows = duck.execute(
        f"""WITH {facts_cte([MONTH])}, zb AS (SELECT DISTINCT LocationID, Borough FROM zones)
        SELECT zb.Borough, list(f.TripTimeInMinutes ORDER BY f.TripTimeInMinutes)
        FROM facts f JOIN zb ON f.PickupLocationId = zb.LocationID WHERE f.TripTimeInMinutes IS NOT NULL GROUP BY zb.Borough"""
    ).fetchall()
    assert set(got) == {b for b, _ in rows}
    for borough, values in rows:
        n = len(values)
        assert got[borough].n == n
        for q, value in ((0.5, got[borough].p50), (0.9, got[borough].p90), (0.99, got[borough].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_routes_within_five_percent(spark, tables, duck):
    got = {(r.TaxiType, r.ProcessMonth): r.routes for r in reports.approx_distinct_routes(spark, tables).collect()}
    exact = duck.execute(
        f"""WITH {facts_cte(['2024-01', '2024-02', '2024-03'])}
        SELECT TaxiType, ProcessMonth, count(DISTINCT (PickupLocationId, DropLocationId)) FROM facts GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact) == 9
    for feed, month, n in exact:
        assert abs(got[(feed, month)] - n) <= 0.05 * n


def test_trips_for_base_is_a_sub_multiset(spark, tables, duck):
    rows = [tuple(r) for r in reports.trips_for_base(spark, tables).collect()]
    enriched = duck.execute(FHV_ENRICHED_TRIPS_SQL + " ").fetchall()
    matching = [tuple(r) for r in enriched if r[0] == "B50007"]
    assert len(rows) == min(10, len(matching))
    pool = list(matching)
    for row in rows:
        assert row in pool
        pool.remove(row)
