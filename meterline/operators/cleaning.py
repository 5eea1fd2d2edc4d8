"""Cleaning rules of the trip feeds and the per-rule row audit.

Rule order matters and is fixed: measure filters, location filter, default
filling, then whole-row deduplication. Deduplication runs before projection,
so rows made equal by filling collapse, while rows that differ only in a
column the fact does not keep survive as identical fact rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterline.feeds import FeedSpec
from meterline.months import Month

# Values filled into missing metered fields: payment type 5 (unknown), rate code 1 (standard).
METERED_DEFAULTS = {"payment_type": 5, "RatecodeID": 1}

# Columns that never take part in row equality: where a row landed is not part of the trip.
NOT_COMPARED = ("source_file",)


def positive_measures() -> Column:
    """Passenger count and distance both above zero; null fails."""
    return (F.col("passenger_count") > 0) & (F.col("trip_distance") > 0)


def fill_metered_defaults(df: DataFrame) -> DataFrame:
    return df.fillna(METERED_DEFAULTS)


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per group equal in every column except the landing file; nulls compare equal.

    Spark plans this as a hash aggregate with a map-side partial step, so
    copies collapse before the shuffle and a hot repeated row costs no skew.
    """
    return df.drop(*NOT_COMPARED).dropDuplicates()


def clean_metered(raw: DataFrame, feed: FeedSpec, month: Month | None = None) -> DataFrame:
    """Apply the metered rules in order; keep the raw columns (minus ``source_file``).

    ``month`` optionally adds the month window as a last step; loads leave it off
    so late rows stay with the file they landed in.
    """
    kept = raw.where(positive_measures() & feed.located())
    cleaned = dedup_rows(fill_metered_defaults(kept))
    if month is not None:
        cleaned = cleaned.where(feed.in_month_window(month))
    return cleaned


def clean_fhv(raw: DataFrame, feed: FeedSpec, month: Month | None = None) -> DataFrame:
    """For-hire rules: both zones present, then whole-row deduplication across the month's files."""
    cleaned = dedup_rows(raw.where(feed.located()))
    if month is not None:
        cleaned = cleaned.where(feed.in_month_window(month))
    return cleaned


def rule_counts(raw: DataFrame, feed: FeedSpec, month: Month | None = None, by=()) -> DataFrame:
    """Rows left after each cleaning rule, per group of ``by`` columns, from one pass.

    Every row is keyed by its filled content when it passes the row filters
    and by null otherwise; one aggregation (partial first, so the null key and
    repeated rows collapse before the shuffle) then yields: ``raw``,
    ``first`` (after the measure filter; all rows for for-hire trips),
    ``located``, ``distinct`` (deduplicated) and ``in_window``. The window is
    that of ``month``, or of each row's ``ProcessMonth`` when ``month`` is
    None.
    """
    by = list(by)
    compared = [c for c in raw.columns if c not in NOT_COMPARED and c not in by]
    if feed.metered:
        first = positive_measures()
        filled = {
            c: (F.coalesce(F.col(c), F.lit(METERED_DEFAULTS[c]).cast("int")) if c in METERED_DEFAULTS else F.col(c))
            for c in compared
        }
    else:
        first = F.lit(True)
        filled = {c: F.col(c) for c in compared}
    passed = first & feed.located()
    row = F.struct(*[filled[c].alias(c) for c in compared])
    keyed = raw.select(*by, F.coalesce(first, F.lit(False)).alias("_first"), F.when(passed, row).alias("_row"))
    groups = keyed.groupBy(*by, "_first", "_row").agg(F.count(F.lit(1)).alias("_n"))
    if month is not None:
        lo, hi = month.start(), month.end()
    else:
        year = (F.col("ProcessMonth") / 100).cast("int")
        mon = F.col("ProcessMonth") % 100
        lo = F.try_make_timestamp_ntz(year, mon, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        hi = lo + F.expr("INTERVAL 1 MONTH")
    in_window = (F.col(f"_row.{feed.pickup}") >= lo) & (F.col(f"_row.{feed.dropoff}") < hi)
    totals = groups.groupBy(*by).agg(
        F.sum("_n").alias("raw"),
        F.sum(F.when(F.col("_first"), F.col("_n"))).alias("first"),
        F.sum(F.when(F.col("_row").isNotNull(), F.col("_n"))).alias("located"),
        F.count(F.col("_row")).alias("distinct"),
        F.count(F.when(F.col("_row").isNotNull() & in_window, 1)).alias("in_window"),
    )
    return totals.select(*by, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw", "first", "located", "distinct", "in_window")])


def cleaning_audit(raw: DataFrame, feed: FeedSpec, month: Month) -> DataFrame:
    """Rows before and after each cleaning rule of one month, in order, from one pass over the input.

    Columns: step_no, step, rows_before, rows_after.
    """
    totals = rule_counts(raw, feed, month)
    if feed.metered:
        steps = (
            "stack(4, 1, 'positive', raw, first, 2, 'located', first, located, "
            "3, 'deduplicated', located, distinct, 4, 'in_window', distinct, in_window)"
        )
    else:
        steps = (
            "stack(3, 1, 'located', raw, located, 2, 'deduplicated', located, distinct, "
            "3, 'in_window', distinct, in_window)"
        )
    return totals.select(F.expr(steps).alias("step_no", "step", "rows_before", "rows_after")).select(
        F.col("step_no").cast("int"), "step", "rows_before", "rows_after"
    )


def observed_clean(raw: DataFrame, feed: FeedSpec, month: Month):
    """The cleaned rows of ``raw`` plus observations that count every rule while they are computed.

    Returns ``(cleaned, observations)``; after an action on a plan built from
    ``cleaned`` (such as the fact write), ``observations`` maps ``raw``,
    ``positive``, ``located``, ``deduplicated`` and ``in_window`` to row
    counts, with no extra pass over the data. The observation points keep the
    rule filters from being pushed into the scan, so loads observe only on
    request.
    """
    tag = uuid.uuid4().hex[:8]
    first = positive_measures() if feed.metered else F.lit(True)
    landed, kept, unique = Observation(f"landed-{tag}"), Observation(f"kept-{tag}"), Observation(f"unique-{tag}")
    rows = raw.observe(landed, F.count(F.lit(1)).alias("raw"), F.count(F.when(first, 1)).alias("positive"))
    rows = rows.where(first & feed.located()).observe(kept, F.count(F.lit(1)).alias("located"))
    if feed.metered:
        rows = fill_metered_defaults(rows)
    in_window = feed.in_month_window(month)
    cleaned = dedup_rows(rows).observe(
        unique, F.count(F.lit(1)).alias("deduplicated"), F.count(F.when(in_window, 1)).alias("in_window")
    )
    return cleaned, (landed, kept, unique)


def observed_counts(observations) -> dict[str, int]:
    """Merge the observed metrics of ``observed_clean`` into one dict of row counts."""
    counts: dict[str, int] = {}
    for observation in observations:
        counts.update({k: int(v or 0) for k, v in observation.get.items()})
    return counts
