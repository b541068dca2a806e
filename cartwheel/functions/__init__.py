"""Column expressions shared by every job: dates, windows, statuses, money and hashing."""

from cartwheel.functions.dates import day_of, in_window, month_start, window_bounds
from cartwheel.functions.money import exact_ratio, money
from cartwheel.functions.status import (
    DECLARED_STATUSES,
    REVENUE_STATUSES,
    is_declared_status,
    is_revenue_status,
)
from cartwheel.functions.hashing import bucket, unit_hash

__all__ = [
    "DECLARED_STATUSES",
    "REVENUE_STATUSES",
    "bucket",
    "day_of",
    "exact_ratio",
    "in_window",
    "is_declared_status",
    "is_revenue_status",
    "money",
    "month_start",
    "unit_hash",
    "window_bounds",
]
