"""Landed months: parsing, validation and literal bounds."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_FORMS = (
    re.compile(r"^(\d{4})-(\d{2})$"),
    re.compile(r"^(\d{4})(\d{2})$"),
)


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month such as 2024-02, the unit of every warehouse load."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not (1900 <= self.year <= 9999) or not (1 <= self.month <= 12):
            raise ValueError(f"not a valid month: {self.year:04d}-{self.month:02d}")

    @classmethod
    def parse(cls, value: Month | str | int) -> Month:
        """Accept ``Month``, ``'2024-02'``, ``'202402'`` or ``202402``; refuse anything else."""
        if isinstance(value, Month):
            return value
        if isinstance(value, bool):
            raise ValueError(f"not a valid yyyymm month: {value!r}")
        text = str(value).strip()
        for form in _MONTH_FORMS:
            match = form.match(text)
            if match:
                return cls(int(match.group(1)), int(match.group(2)))
        raise ValueError(f"not a valid yyyymm month: {value!r}")

    @property
    def yyyymm(self) -> int:
        return self.year * 100 + self.month

    @property
    def dashed(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def next(self) -> Month:
        if self.month == 12:
            return Month(self.year + 1, 1)
        return Month(self.year, self.month + 1)

    def start(self) -> Column:
        """First instant of the month as a zone-free timestamp literal."""
        return F.expr(f"TIMESTAMP_NTZ '{self.dashed}-01 00:00:00'")

    def end(self) -> Column:
        """First instant of the following month (exclusive upper bound)."""
        return self.next().start()


def parse_months(values) -> list[Month]:
    """Parse a month or an iterable of months, keeping order and dropping repeats."""
    if isinstance(values, (str, int, Month)):
        values = [values]
    out: list[Month] = []
    for value in values:
        month = Month.parse(value)
        if month not in out:
            out.append(month)
    if not out:
        raise ValueError("at least one month is required")
    return out
