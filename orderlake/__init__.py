"""orderlake: incremental order analytics on Spark.

Turns a changing e-commerce ``orders`` table, captured in batches by an
``updated_at`` mark, into a curated zone, a quarantine zone, an order fact,
product and date dimensions, per-run quality metrics, analytical reports and
data checks, using only DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["config", "schemas"]
