"""Derived trip columns: calendar parts, duration in minutes and trip type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHARED_TRIP = "SharedTrip"
SOLO_TRIP = "SoloTrip"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(ts) -> list[Column]:
    """``TripYear``, ``TripMonth`` and ``TripDay`` of a timestamp (the pickup)."""
    ts = _col(ts)
    return [
        F.year(ts).alias("TripYear"),
        F.month(ts).alias("TripMonth"),
        F.dayofmonth(ts).alias("TripDay"),
    ]


def duration_minutes(start, end) -> Column:
    """Minutes from ``start`` to ``end``, rounded half away from zero, as a double.

    Each end is truncated to whole seconds first (epoch seconds), so 00.9 s to
    30.1 s is 30 seconds. On zone-free timestamps there is no clock-change
    shift. 150 s gives 3.0 and -90 s gives -2.0; a null end gives null.
    """
    seconds = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.round(seconds / F.lit(60.0))


def trip_type(shared: Column) -> Column:
    """``SharedTrip`` where ``shared`` is true, otherwise (also when null) ``SoloTrip``."""
    return F.when(shared, F.lit(SHARED_TRIP)).otherwise(F.lit(SOLO_TRIP))


def hour_start(ts) -> Column:
    """The timestamp truncated to its hour, staying zone-free.

    ``date_trunc`` returns a session-zone timestamp, which would shift
    wall-clock hours around clock changes; this rebuilds the hour from its
    calendar parts instead.
    """
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def exact_sum(c) -> Column:
    """Sum of a double column done in ``decimal(38,10)``, returned as a double.

    Decimal addition is exact, so the total no longer depends on the order in
    which partitions are combined: the same data gives the same bits on any
    partitioning. Ten decimal places hold cents and distances exactly. A group
    whose values or total the decimal cannot hold (beyond 1e28, NaN, infinity)
    falls back to the ordinary double sum instead of failing.
    """
    c = _col(c)
    as_decimal = c.try_cast("decimal(38,10)")
    misfits = F.count(F.when(c.isNotNull() & as_decimal.isNull(), 1))
    return F.coalesce(F.when(misfits == 0, F.try_sum(as_decimal).cast("double")), F.sum(c))


def exact_mean(c) -> Column:
    """Mean of a double column over non-null values: the exact decimal sum, as a double, over the count."""
    return exact_sum(c) / F.count(_col(c))
