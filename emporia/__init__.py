"""Real-time shop warehouse on Spark.

App log posts and the database change feed become daily active devices,
masked order facts, coupon-abuse alerts and a wide sale table; serving
queries answer daily totals, hourly comparisons and keyword searches over
them. Every operator is a DataFrame (or Column) function, so the same code
runs in batch jobs and in Structured Streaming micro-batches.
"""

DEFAULT_DAY = "2024-06-07"
DEFAULT_KEYWORD = "青峰"
