"""The three trip feeds and what distinguishes them.

One frozen spec per feed drives the shared landing, cleaning and conforming
code, so the yellow, green and for-hire pipelines differ only in data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.months import Month


@dataclass(frozen=True)
class FeedSpec:
    """Names and rules of one landed trip feed."""

    label: str  # TaxiType label used in cross-feed reports
    table: str  # name of the landed table
    file_prefix: str  # landing file names start with prefix + 'YYYY-MM'
    pickup: str
    dropoff: str
    pickup_zone: str
    dropoff_zone: str
    fact_table: str
    metered: bool

    def file_month_prefix(self, month: Month) -> str:
        return f"{self.file_prefix}{month.dashed}"

    def month_files(self, month: Month, column: str = "source_file") -> Column:
        """Rows whose landing file is named for ``month`` (pushed to the scan)."""
        return F.col(column).startswith(self.file_month_prefix(month))

    def months_files(self, months, column: str = "source_file") -> Column:
        cond = None
        for month in months:
            part = self.month_files(month, column)
            cond = part if cond is None else (cond | part)
        return cond

    def located(self) -> Column:
        """Both zone ids present."""
        return F.col(self.pickup_zone).isNotNull() & F.col(self.dropoff_zone).isNotNull()

    def in_month_window(self, month: Month) -> Column:
        """Pickup at or after the month start and drop-off before the next month's start.

        The two bounds test different columns; a null drop-off fails.
        """
        return (F.col(self.pickup) >= month.start()) & (F.col(self.dropoff) < month.end())


YELLOW = FeedSpec(
    label="Yellow",
    table="yellow_trips",
    file_prefix="yellow_tripdata_",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    fact_table="FactYellowTaxiTripData",
    metered=True,
)

GREEN = FeedSpec(
    label="Green",
    table="green_trips",
    file_prefix="green_tripdata_",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    fact_table="FactGreenTaxiTripData",
    metered=True,
)

FHV = FeedSpec(
    label="FHV",
    table="fhv_trips",
    file_prefix="fhv_tripdata_",
    pickup="Pickup_DateTime",
    dropoff="DropOff_datetime",
    pickup_zone="PUlocationID",
    dropoff_zone="DOlocationID",
    fact_table="FactFhvTaxiTripData",
    metered=False,
)

FEEDS = (YELLOW, GREEN, FHV)
METERED_FEEDS = (YELLOW, GREEN)


def file_month_start(column: str = "source_file") -> Column:
    """First instant of the month a landing file is named for (``..._YYYY-MM...``)."""
    year = F.regexp_extract(F.col(column), r"(\d{4})-(\d{2})", 1).try_cast("int")
    month = F.regexp_extract(F.col(column), r"(\d{4})-(\d{2})", 2).try_cast("int")
    return F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def file_process_month(column: str = "source_file") -> Column:
    """``yyyymm`` of the month a landing file is named for, as an int."""
    ym = F.regexp_extract(F.col(column), r"(\d{4})-(\d{2})", 0)
    return F.regexp_replace(ym, "-", "").try_cast("int")
