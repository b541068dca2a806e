"""Typed scans of the shop's Parquet tables and the table sinks."""

from cartwheel.sources.tables import ShopTables, distinct_rows, read_typed_table, table_path, typed_projection

__all__ = ["ShopTables", "distinct_rows", "read_typed_table", "table_path", "typed_projection"]
