"""The six retail feeds: declared schemas, keys and table names.

A feed arrives as headered, comma-separated files under one raw root. Its
schema is declared, never inferred; columns bind by position. The first field
of each feed is declared non-nullable, which a file read does not enforce.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (FloatType, IntegerType, StringType, StructField,
                               StructType)


@dataclass(frozen=True)
class FeedSpec:
    name: str            # feed name
    glob: str            # file pattern relative to the raw root
    schema: StructType   # declared columns, in file order
    key: tuple[str, ...]  # the business key of a row
    bronze_table: str    # table name in the bronze layer
    landed_table: str    # name of the landed-text table of the feed

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, object]) -> StructType:
    # The first field is declared non-nullable, as in the feed definitions.
    return StructType([StructField(n, t, i > 0) for i, (n, t) in enumerate(fields)])


S, I, F32 = StringType(), IntegerType(), FloatType()

# Declared feed schemas: column names and types, in file order.
BRANDS = FeedSpec(
    "brands", "brands/*.csv",
    _schema(("brand_code", S), ("brand_name", S), ("category_code", S)),
    ("brand_code",), "brz_brands", "raw_brands")

CATEGORY = FeedSpec(
    "category", "category/*.csv",
    _schema(("category_code", S), ("category_name", S)),
    ("category_code",), "brz_category", "raw_category")

CUSTOMERS = FeedSpec(
    "customers", "customers/*.csv",
    _schema(("customer_id", S), ("phone", S), ("country_code", S), ("country", S), ("state", S)),
    ("customer_id",), "brz_customer", "raw_customers")

DATE = FeedSpec(
    "date", "date/*.csv",
    _schema(("date", S), ("year", S), ("day_name", S), ("quarter", I), ("week_of_year", I)),
    ("date",), "brz_date", "raw_dates")

ORDER_ITEMS = FeedSpec(
    "order_items", "order_items/landing/*.csv",
    _schema(("dt", S), ("order_ts", S), ("customer_id", S), ("order_id", I), ("item_seq", I),
            ("product_id", S), ("quantity", I), ("unit_price_currency", S), ("unit_price", F32),
            ("discount_pct", S), ("tax_amount", F32), ("channel", S), ("coupon_code", S)),
    ("order_id", "item_seq"), "brz_order_items", "raw_order_items")

PRODUCTS = FeedSpec(
    "products", "products/*.csv",
    _schema(("product_id", S), ("sku", S), ("category_code", S), ("brand_code", S), ("color", S),
            ("size", S), ("material", S), ("weight_grams", S), ("length_cm", S),
            ("width_cm", F32), ("height_cm", F32), ("rating_count", I)),
    ("product_id",), "brz_products", "raw_products")

# Load order of a full bronze refresh.
ALL_FEEDS = (BRANDS, CATEGORY, CUSTOMERS, DATE, ORDER_ITEMS, PRODUCTS)
FEEDS = {f.name: f for f in ALL_FEEDS}

LINEAGE_COLUMNS = ("_source_file", "ingested_at")
