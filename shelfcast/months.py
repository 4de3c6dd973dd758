"""A calendar month type that supports comparison, arithmetic and ranges."""

from __future__ import annotations

import re
from dataclasses import dataclass

_MONTH_NAMES = "january february march april may june july august september october november december"


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``yyyyMM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must lie in 1..12, got {self.month}")

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a month such as ``2015-11`` or ``201511``."""
        match = re.fullmatch(r"([0-9]{4})-?([0-9]{2})", text)
        if not match:
            raise ValueError(f"expected a month such as 2015-11, got {text!r}")
        return cls(int(match[1]), int(match[2]))

    @property
    def period(self) -> int:
        """The number of months since January of year 0, as stored in the ``period`` column."""
        return self.year * 12 + self.month - 1

    @property
    def name(self) -> str:
        """The lowercase English month name, independent of locale."""
        return _MONTH_NAMES.split()[self.month - 1]

    def through(self, end: Month) -> list[Month]:
        """Return all months from this one to ``end``, inclusive."""
        return [self + offset for offset in range(end.period - self.period + 1)]

    def __add__(self, months: int) -> Month:
        year, month = divmod(self.period + months, 12)
        return Month(year, month + 1)

    def __sub__(self, months: int) -> Month:
        return self + -months

    def __str__(self) -> str:
        return f"{self.year:04d}{self.month:02d}"
