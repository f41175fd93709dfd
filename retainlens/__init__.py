"""retainlens: membership churn and segmentation analytics on Spark.

The library turns a retail membership export, or raw accounts and a point-of-sale
transaction log, into recency/frequency/monetary (RFM) scores, spend tiers, K-Means
segments, a churn classifier with its evaluation, and the report tables a retention
team reads: churn drivers, retention lifts, revenue at risk and campaign audiences.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the work runs on the executors. Only bounded
statistics (counts, percentiles, bucket offsets, model parameters) reach the driver.
"""

__version__ = "0.1.0"
