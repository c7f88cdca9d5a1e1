"""Web-shop analytics on Spark.

The package turns two raw inputs of a web shop into answers:

* a nested session export (one row per visit, hits and products nested inside)
  becomes a star schema of five dimensions and three facts, and a set of
  reports over it (top customers, product growth, channel conversion,
  engagement segments, churn) plus site, funnel and catalogue analyses;
* raw product-API responses and landed NDJSON snapshots become typed product
  rows, published snapshots and a current product state.

Every function takes and returns Spark DataFrames; nothing pulls table data to
the driver.  ``shopmetrics.jobs`` holds one runnable entry point per job.
"""

__all__ = ["jobs"]
