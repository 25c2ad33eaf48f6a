"""Calendar date ranges."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.functions.times import date_literal


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of(cls, first: str, last: str) -> "Period":
        """Build a period from two ``yyyy-MM-dd`` dates."""
        return cls(date.fromisoformat(first), date.fromisoformat(last))

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def following(self, days: int) -> "Period":
        """Return the period of ``days`` days immediately after this one."""
        return Period(self.last + timedelta(1), self.last + timedelta(days))

    def in_year(self, year: int) -> "Period":
        """Return the same calendar dates, shifted to start in ``year``."""
        offset = year - self.first.year
        return Period(
            *(day.replace(year=day.year + offset) for day in (self.first, self.last))
        )

    def covers(self, day: Column) -> Column:
        return day.between(date_literal(self.first), date_literal(self.last))

    def dates(self) -> Column:
        """Return an array column of every date in the period."""
        return F.sequence(date_literal(self.first), date_literal(self.last))
