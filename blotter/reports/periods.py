"""Preset and custom date ranges for trend reports."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

PRESETS = ("90d", "1y", "ytd", "all")
GRANULARITIES = ("day", "week", "month")

# Maximum span in days (last date minus first) for a custom period to use daily or weekly granularity.
MAX_DAILY_SPAN = 120
MAX_WEEKLY_SPAN = 550


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`, bucketed by `granularity`: 'day', 'week' or 'month'.

    `jurisdiction` and `category` are optional incident filters.
    """

    name: str
    first: date
    last: date
    granularity: str
    jurisdiction: str | None = None
    category: str | None = None

    @property
    def days(self) -> int:
        """The number of days in the period; zero or negative if it falls outside the data's date range."""
        return (self.last - self.first).days + 1


@dataclass(frozen=True)
class DateExtent:
    """The first and last dates with data. Periods are clamped to this range."""

    first: date
    last: date

    def preset(
        self, name: str, jurisdiction: str | None = None, category: str | None = None
    ) -> Period:
        """Return one of the `PRESETS`, ending on the last date. A one-year lookback from 29 February starts on 1 March."""
        last = self.last
        start, granularity = {
            "90d": (last - timedelta(days=90), "day"),
            "1y": (
                date(last.year - 1, last.month, 1) + timedelta(days=last.day - 1),
                "week",
            ),
            "ytd": (date(last.year, 1, 1), "week"),
            "all": (self.first, "month"),
        }[name]
        return Period(
            name, max(start, self.first), last, granularity, jurisdiction, category
        )

    def presets(
        self, jurisdiction: str | None = None, category: str | None = None
    ) -> list[Period]:
        """Return all preset periods with the given filters."""
        return [self.preset(name, jurisdiction, category) for name in PRESETS]

    def months(
        self,
        name: str,
        one: str,
        other: str,
        jurisdiction: str | None = None,
        category: str | None = None,
    ) -> Period:
        """Return the inclusive period between two ``yyyy-mm`` months, in either order. Its span sets the granularity."""
        start, end = sorted(date.fromisoformat(f"{month}-01") for month in (one, other))
        first = max(start, self.first)
        last = min(
            end.replace(day=calendar.monthrange(end.year, end.month)[1]), self.last
        )
        span = (last - first).days
        granularity = (
            "day"
            if span <= MAX_DAILY_SPAN
            else "week" if span <= MAX_WEEKLY_SPAN else "month"
        )
        return Period(name, first, last, granularity, jurisdiction, category)
