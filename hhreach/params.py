"""Run parameters shared by every job.

One immutable object carries the selection that both reports use, so the
campaign list, window and strategy are stated once per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Constant label columns written into both reports in place of real
# campaign metadata, in report column order.
DEFAULT_LABELS: dict[str, str] = {
    "advertiser_name": "advertiser",
    "campaign_name": "campaign",
    "division_L0": "division",
    "department_L1": "department",
    "category_L2": "category",
    "subcategory_L3": "subcategory",
    "sales_channel": "sales channel",
    "itemset_priority": "itemset_priority",
}


_defaults: dict[str, object] = {}


def set_defaults(as_of: dt.date | None = None, campaign_ids: tuple[str, ...] | None = None,
                 categories: tuple[str, ...] | None = None) -> None:
    """State the run date and selection of this process's runs that don't give their own.

    Without this, runs are dated today (UTC) and select all campaigns and categories.
    """
    _defaults.update(as_of=as_of, campaign_ids=campaign_ids, categories=categories)


def _default(name: str) -> object:
    return field(default_factory=lambda: _defaults.get(name))


def _run_date() -> dt.date:
    return _defaults.get("as_of") or dt.datetime.now(dt.timezone.utc).date()


@dataclass(frozen=True)
class RunParams:
    """Selection and window of one reporting run.

    ``campaign_ids``, ``campaign_names`` and ``subcategories`` narrow the
    conversion report; ``None`` means no condition and an empty tuple selects
    nothing.  ``categories`` narrows the impression feeds.  The trailing window
    runs from ``as_of`` (by default today) minus ``months`` calendar months to ``as_of``, both
    ends included.
    """

    as_of: dt.date = field(default_factory=_run_date)
    months: int = 12
    campaign_ids: tuple[str, ...] | None = _default("campaign_ids")
    campaign_names: tuple[str, ...] | None = None
    subcategories: tuple[str, ...] | None = None
    categories: tuple[str, ...] | None = _default("categories")
    strategy: str = "fair_share_14d"
    labels: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_LABELS))

    def __post_init__(self) -> None:
        if isinstance(self.as_of, str):
            object.__setattr__(self, "as_of", dt.date.fromisoformat(self.as_of))
        if not isinstance(self.as_of, dt.date) or isinstance(self.as_of, dt.datetime):
            raise ValueError(f"as_of must be a date, got {self.as_of!r}")
        if not isinstance(self.months, int) or self.months < 0:
            raise ValueError(f"months must be a non-negative integer, got {self.months!r}")
        if not isinstance(self.strategy, str) or not self.strategy:
            raise ValueError("strategy must be a non-empty string")
        for name in ("campaign_ids", "campaign_names", "subcategories", "categories"):
            value = getattr(self, name)
            if value is None:
                continue
            if isinstance(value, str):
                raise ValueError(f"{name} must be a sequence of strings, not one string")
            value = tuple(value)
            if not all(isinstance(v, str) for v in value):
                raise ValueError(f"{name} must hold strings only")
            object.__setattr__(self, name, value)
        unknown = set(self.labels) - set(DEFAULT_LABELS)
        if unknown:
            raise ValueError(f"unknown label columns: {sorted(unknown)}")

    @property
    def window_start(self) -> dt.date:
        """First day of the trailing window (calendar months, end-of-month clamped)."""
        month_index = self.as_of.year * 12 + self.as_of.month - 1 - self.months
        year, month = divmod(month_index, 12)
        month += 1
        last_day = _days_in_month(year, month)
        return dt.date(year, month, min(self.as_of.day, last_day))

    def with_(self, **changes) -> "RunParams":
        return replace(self, **changes)

    def label(self, name: str) -> str:
        return {**DEFAULT_LABELS, **self.labels}[name]


def _days_in_month(year: int, month: int) -> int:
    if month == 12:
        return 31
    return (dt.date(year, month + 1, 1) - dt.timedelta(days=1)).day
