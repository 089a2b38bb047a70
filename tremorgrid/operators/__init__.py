"""Distributed operators not built into Spark, implemented with joins, aggregations and window functions."""
