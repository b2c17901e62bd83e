"""shoplens: shop analytics, referral rewards and coupon-wallet jobs on Spark.

The package turns the raw tables of an online shop (posts and their key-value
attributes, order items, users, CRM exports and event logs) into typed tables
and reports. Every operator is a plain function from DataFrames to a DataFrame;
the jobs in :mod:`shoplens.plans` wire them to table paths.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
