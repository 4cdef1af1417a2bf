"""Predefined queries: `(spark, data_dir) -> DataFrame` over a directory of raw feeds.

Each query uses the cheapest `Marketplace` view that gives a correct result and applies an
operator with its defaults. `sql/` contains equivalent queries in portable, unoptimised SQL.
"""
