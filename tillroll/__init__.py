"""tillroll: weekly retail sales analytics on Spark.

The package loads a weekly sales feed, a store list and per-store weekly
economic indicators, joins them into one wide table and answers profiling,
KPI, ranking, volatility, time-series, forecasting and feed-history
questions over it.  Every job is a DataFrame plan built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
