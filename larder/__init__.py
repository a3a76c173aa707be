"""Spark-native analytics for multi-location food and retail businesses.

Sales, stock, demand features, forecasts, expiry-risk decisions, recipes and
reports, each as a DataFrame-to-DataFrame operator whose work runs in Spark.
"""

__version__ = "0.1.0"
