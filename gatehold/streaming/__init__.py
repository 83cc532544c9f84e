"""Structured Streaming jobs that process files as they arrive.

Flight records can arrive months late and must not be dropped, so watermarks cannot be used to bound state.
Aggregates bounded by airport and date use Spark's state store. State that grows with the record count is kept
in time-partitioned Parquet tables, and each micro-batch reads only the partitions it affects.
"""
