"""eventlens: user-behaviour analytics on Spark.

Trending items and pages over sliding windows, page views and unique
visitors, marketing-channel counts, capped ad-click counts with blacklist
warnings, login-failure alerts and order payment timeouts, for batch tables
and Structured Streaming, plus ingestion of the raw logs they come from.

Every job is a plain function from DataFrames to a DataFrame, built from
Spark's own operators so that Catalyst and adaptive execution plan it.
"""

__version__ = "0.1.0"
