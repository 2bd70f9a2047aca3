"""Sources: feed definitions and readers for CSV feeds and landed-text tables."""

from stratum.sources.feeds import (ALL_FEEDS, BRANDS, CATEGORY, CUSTOMERS, DATE, FEEDS,
                                   ORDER_ITEMS, PRODUCTS, FeedSpec)
from stratum.sources.readers import (add_lineage, read_csv_feed, read_landed, read_raw,
                                     type_landed)

__all__ = [
    "ALL_FEEDS", "BRANDS", "CATEGORY", "CUSTOMERS", "DATE", "FEEDS", "ORDER_ITEMS",
    "PRODUCTS", "FeedSpec", "add_lineage", "read_csv_feed", "read_landed", "read_raw",
    "type_landed",
]
