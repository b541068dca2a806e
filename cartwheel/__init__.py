"""cartwheel: order analytics for an online shop, written as Spark DataFrame jobs.

Revenue, seller, product and order-status queries; parameterised reports with
append-only snapshots; month-partitioned and clustered table layouts;
distributed generation of synthetic shop data; loading with quarantine; data
quality and constraint audits; and Structured Streaming versions of the
running reports.
"""

__version__ = "0.1.0"
