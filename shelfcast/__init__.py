"""shelfcast: retail time-series analytics and forecasting on Spark.

The library turns raw daily store sales, store metadata, oil prices, store
transactions and a holiday calendar into merged and cleaned panels, profiles
and aggregates them, builds model features and sequence windows, and fits,
scores and backtests per-series autoregressive and recurrent forecasts.
Every operator is a function from DataFrames to DataFrames so that plans stay
lazy and Catalyst optimises them end to end.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
