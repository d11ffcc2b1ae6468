"""ledgerline: Spark-native retail and clickstream data processing.

The library turns raw retail extracts (customers, products, orders, payments)
into cleaned, key-checked silver tables and gold sales marts, and turns daily
clickstream feed landings (logins, product views, checkouts and raw API
responses) into current per-day feeds, checkout alarms, merged day documents
and funnel analytics.  Every job is a Spark DataFrame plan: work is spread by
Spark's partitioning and shuffles, never gathered on the driver.

Packages
--------
functions   column expressions: parsing dirty text into numbers and dates,
            trimming, zero defaults
operators   generic DataFrame operators: keyed deduplication, key checks,
            bucketed time-range joins, sessionization, connected components,
            column profiles
sources     reading tables by name, layer storage with schema checks,
            Parquet exports, JSON feed files, raw response parsing and a
            Python data source for the HTTP feed service
retail      the retail cleaning rules, silver build and gold marts
clickstream feed landing, checkout gate, day documents and funnel linking
plans       ready-made query plans of the form ``plan(spark, root)`` that
            read the raw tables in ``root`` and return a DataFrame
streaming   Structured Streaming versions of the feed landing and totals
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
