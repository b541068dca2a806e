"""Order status vocabulary.

Statuses compare exactly: case and surrounding spaces matter, so ' Paid' or
'paid' is neither a revenue status nor a declared one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six declared order statuses, in lifecycle order.
DECLARED_STATUSES = ("PLACED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")

# Statuses whose orders count as revenue.
REVENUE_STATUSES = ("PAID", "SHIPPED", "DELIVERED")

# Statuses whose units count as cancelled or returned.
REVERSED_STATUSES = ("CANCELLED", "RETURNED")


def is_revenue_status(col: Column | str = "status") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*REVENUE_STATUSES)


def is_declared_status(col: Column | str = "status") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*DECLARED_STATUSES)
