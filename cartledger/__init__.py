"""cartledger: retail purchase analytics on Spark.

Purchase lines arrive as keyed text messages (a topic) or as landed CSV export
files. They are parsed with native Spark expressions into typed sale rows,
folded into one row per customer (running spend, purchase count and latest
profile), and summarised by demographic reports and dashboard panels. The same
DataFrame transformations serve batch jobs and Structured Streaming.
"""

__all__ = ["schema"]
