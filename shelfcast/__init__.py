"""shelfcast: retail demand analytics and replenishment planning on Apache Spark.

From a daily point-of-sale feed the library computes daily and weekly demand,
product velocity, demand anomalies and time-series features, trains one
gradient-boosted model per store and product in parallel, and turns 14-day
forecasts into reorder recommendations and dashboard reports. Every operator is
a ``DataFrame -> DataFrame`` function that composes with ``DataFrame.transform``.
"""

SERIES_KEYS = ["store_id", "product_id"]
