"""Settings shared by most jobs: the outlier threshold, history range and target month."""

from __future__ import annotations

from dataclasses import dataclass, replace

from shelfcast.months import Month


@dataclass(frozen=True)
class Scope:
    """Outlier threshold and date range of a run.

    Daily rows with ``threshold`` units or more are treated as bulk orders and excluded. The
    training history runs from ``first_month`` to the month before ``target_month``.
    """

    threshold: float = 500.0
    first_month: Month = Month(2013, 1)
    target_month: Month = Month(2015, 11)

    def __post_init__(self) -> None:
        if self.target_month <= self.first_month:
            raise ValueError(
                "the target month must lie after the first month of history"
            )

    @property
    def last_month(self) -> Month:
        """The last month of history."""
        return self.target_month - 1

    @property
    def history(self) -> list[Month]:
        """All months of history, oldest first."""
        return self.first_month.through(self.last_month)

    @property
    def past_years(self) -> list[int]:
        """The years whose history includes the same calendar month as the target."""
        return [
            month.year
            for month in self.history
            if month.month == self.target_month.month
        ]

    @property
    def complete_years(self) -> list[int]:
        """The calendar years fully covered by the history."""
        return [month.year for month in self.history[11:] if month.month == 12]

    def one_month_earlier(self) -> Scope:
        """Return a backtest scope that targets the last month of history."""
        return replace(self, target_month=self.last_month)


DEFAULT_SCOPE = Scope()

# Tree models trained on lag features overfit to bulk orders, so their jobs use a lower outlier threshold.
BOOSTING_SCOPE = Scope(threshold=300.0)
