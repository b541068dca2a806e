"""Declared tables of the shop: columns, types, defaults, row rules, keys and references.

Parquet tables enforce none of these on write, so each table carries a
declarative spec that the constraint audits (:mod:`cartwheel.operators.audits`)
and the loading jobs (:mod:`cartwheel.plans.loading`) evaluate as Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.status import DECLARED_STATUSES

Rule = Callable[[], Column]


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of the child refer to ``parent_columns`` of ``parent``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return "fk:" + ",".join(self.columns)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    # Declared defaults for columns a source may lack.
    defaults: dict[str, object] = field(default_factory=dict)
    # Columns that may be null; every other column is NOT NULL.
    nullable: tuple[str, ...] = ()
    # Maximum lengths in characters.
    max_lengths: dict[str, int] = field(default_factory=dict)
    # CHECK rules: name -> expression that is true (or null) when the row is valid.
    checks: dict[str, Rule] = field(default_factory=dict)
    # Primary and unique keys, each a tuple of columns.
    keys: tuple[tuple[str, ...], ...] = ()
    references: tuple[ForeignKey, ...] = ()
    # Columns whose equality makes two rows copies of each other.
    row_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def row_rules(self) -> dict[str, Column]:
        """Every row rule by name: a column that is false only for a breaking row.

        A CHECK rule that evaluates to null passes, as in SQL; NOT NULL and
        length rules are explicit about nulls.
        """
        rules: dict[str, Column] = {}
        for c in self.columns:
            if c not in self.nullable:
                rules[f"not_null:{c}"] = F.col(c).isNotNull()
        for c, n in self.max_lengths.items():
            rules[f"max_length:{c}"] = F.coalesce(F.char_length(F.col(c)) <= n, F.lit(True))
        for name, rule in self.checks.items():
            rules[name] = F.coalesce(rule(), F.lit(True))
        return rules


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


LONG, INT, SHORT = T.LongType(), T.IntegerType(), T.ShortType()
STR, BOOL, DATE, TS = T.StringType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
RATING = T.DecimalType(2, 1)


def _rating_range() -> Column:
    return F.col("rating").between(0, 5)


BRANDS = TableSpec(
    name="brands",
    schema=T.StructType([_f("brand_id", LONG), _f("brand_name", STR), _f("country", STR), _f("created_at", TS)]),
    nullable=("country",),
    keys=(("brand_id",),),
    row_key=("brand_id",),
)

CATEGORIES = TableSpec(
    name="categories",
    schema=T.StructType(
        [
            _f("category_id", LONG),
            _f("category_name", STR),
            _f("parent_category_id", LONG),
            _f("level", SHORT),
            _f("created_at", TS),
        ]
    ),
    nullable=("parent_category_id",),
    checks={"level_domain": lambda: F.col("level").isin(1, 2)},
    keys=(("category_id",),),
    references=(ForeignKey(("parent_category_id",), "categories", ("category_id",)),),
    row_key=("category_id",),
)

SELLERS = TableSpec(
    name="sellers",
    schema=T.StructType(
        [
            _f("seller_id", LONG),
            _f("seller_name", STR),
            _f("join_date", DATE),
            _f("seller_type", STR),
            _f("rating", RATING),
            _f("country", STR),
        ]
    ),
    checks={"rating_range": _rating_range},
    keys=(("seller_id",),),
    row_key=("seller_id",),
)

SHOPPERS = TableSpec(
    name="shoppers",
    schema=T.StructType(
        [
            _f("shopper_id", LONG),
            _f("shopper_name", STR),
            _f("email", STR),
            _f("phone", STR),
            _f("join_date", DATE),
            _f("country", STR),
            _f("created_at", TS),
            _f("is_active", BOOL),
        ]
    ),
    defaults={"is_active": True},
    nullable=("phone",),
    max_lengths={"email": 180},
    keys=(("shopper_id",), ("email",)),
    row_key=("shopper_id",),
)

PRODUCTS = TableSpec(
    name="products",
    schema=T.StructType(
        [
            _f("product_id", LONG),
            _f("product_name", STR),
            _f("category_id", LONG),
            _f("brand_id", LONG),
            _f("seller_id", LONG),
            _f("price", MONEY),
            _f("discount_price", MONEY),
            _f("stock_qty", INT),
            _f("rating", RATING),
            _f("created_at", TS),
            _f("is_active", BOOL),
        ]
    ),
    defaults={"is_active": True},
    max_lengths={"product_name": 200},
    checks={
        "price_positive": lambda: F.col("price") > 0,
        "discount_in_range": lambda: (F.col("discount_price") > 0) & (F.col("discount_price") <= F.col("price")),
        "stock_nonnegative": lambda: F.col("stock_qty") >= 0,
        "rating_range": _rating_range,
    },
    keys=(("product_id",),),
    references=(
        ForeignKey(("category_id",), "categories", ("category_id",)),
        ForeignKey(("brand_id",), "brands", ("brand_id",)),
        ForeignKey(("seller_id",), "sellers", ("seller_id",)),
    ),
    row_key=("product_id",),
)

PROMOTIONS = TableSpec(
    name="promotions",
    schema=T.StructType(
        [
            _f("promotion_id", LONG),
            _f("promotion_name", STR),
            _f("promotion_type", STR),
            _f("discount_type", STR),
            _f("discount_value", T.DecimalType(10, 2)),
            _f("start_date", DATE),
            _f("end_date", DATE),
        ]
    ),
    checks={
        "discount_type_domain": lambda: F.col("discount_type").isin("percentage", "fixed_amount"),
        "discount_value_positive": lambda: F.col("discount_value") > 0,
        "dates_ordered": lambda: F.col("end_date") >= F.col("start_date"),
    },
    keys=(("promotion_id",),),
    row_key=("promotion_id",),
)

PROMOTION_PRODUCTS = TableSpec(
    name="promotion_products",
    schema=T.StructType(
        [_f("promo_product_id", LONG), _f("promotion_id", LONG), _f("product_id", LONG), _f("created_at", TS)]
    ),
    keys=(("promo_product_id",), ("promotion_id", "product_id")),
    references=(
        ForeignKey(("promotion_id",), "promotions", ("promotion_id",)),
        ForeignKey(("product_id",), "products", ("product_id",)),
    ),
    row_key=("promo_product_id",),
)

ORDER_HEADERS = TableSpec(
    name="order_headers",
    schema=T.StructType(
        [
            _f("order_id", LONG),
            _f("shopper_id", LONG),
            _f("order_date", TS),
            _f("status", STR),
            _f("total_amount", MONEY),
            _f("created_at", TS),
        ]
    ),
    defaults={"total_amount": 0},
    max_lengths={"status": 20},
    checks={
        "status_domain": lambda: F.col("status").isin(*DECLARED_STATUSES),
        "total_nonnegative": lambda: F.col("total_amount") >= 0,
        "created_after_order": lambda: F.col("created_at") >= F.col("order_date"),
    },
    keys=(("order_id", "order_date"),),
    references=(ForeignKey(("shopper_id",), "shoppers", ("shopper_id",)),),
    row_key=("order_id",),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=T.StructType(
        [
            _f("order_item_id", LONG),
            _f("order_id", LONG),
            _f("product_id", LONG),
            _f("order_date", TS),
            _f("quantity", INT),
            _f("unit_price", MONEY),
            _f("subtotal", MONEY),
            _f("created_at", TS),
        ]
    ),
    checks={
        "quantity_positive": lambda: F.col("quantity") > 0,
        "unit_price_positive": lambda: F.col("unit_price") > 0,
        "subtotal_matches": lambda: F.col("subtotal") == F.col("quantity") * F.col("unit_price"),
        "created_after_order": lambda: F.col("created_at") >= F.col("order_date"),
    },
    keys=(("order_item_id", "order_date"),),
    references=(
        ForeignKey(("order_id", "order_date"), "order_headers", ("order_id", "order_date")),
        ForeignKey(("product_id",), "products", ("product_id",)),
    ),
    row_key=("order_item_id",),
)

ORDER_STATUS_HISTORY = TableSpec(
    name="order_status_history",
    schema=T.StructType([_f("change_id", LONG), _f("order_id", LONG), _f("status", STR), _f("changed_at", TS)]),
    nullable=("status",),
    keys=(("change_id",),),
    references=(ForeignKey(("order_id",), "order_headers", ("order_id",)),),
    row_key=("change_id",),
)

MONTHLY_REVENUE_SNAPSHOT = TableSpec(
    name="monthly_revenue_snapshot",
    schema=T.StructType(
        [
            _f("snapshot_at", TS),
            _f("month_start", DATE),
            _f("order_count", LONG),
            _f("units_sold", LONG),
            _f("revenue", T.DecimalType(18, 2)),
        ]
    ),
    keys=(("snapshot_at", "month_start"),),
)

DIMENSIONS = (BRANDS, CATEGORIES, SELLERS, SHOPPERS, PRODUCTS, PROMOTIONS, PROMOTION_PRODUCTS)
FACTS = (ORDER_HEADERS, ORDER_ITEMS)
ALL_TABLES = DIMENSIONS + FACTS
SPECS = {s.name: s for s in ALL_TABLES + (ORDER_STATUS_HISTORY, MONTHLY_REVENUE_SNAPSHOT)}

# Load order of the catalogue and shopper tables: parents before children.
CATALOGUE_ORDER = ("brands", "categories", "sellers", "shoppers", "products", "promotions", "promotion_products")
