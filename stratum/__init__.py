"""stratum: layered (bronze, silver, gold) retail analytics on Apache Spark.

Raw retail feeds (brands, categories, customers, calendar, products and order
lines) are loaded as received into bronze tables, cleaned into silver tables,
modelled into a gold star schema and analysed, all with Spark's DataFrame and
SQL APIs.
"""

__version__ = "0.1.0"
