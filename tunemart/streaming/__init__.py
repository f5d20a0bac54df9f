"""Structured Streaming jobs that incrementally update tables from the live event log.

Records can arrive weeks late or with future timestamps, and duplicates can arrive after any delay.
A watermark would drop some of them, and per-record state would grow unbounded without one. These
jobs therefore keep record and user state in Parquet tables, mostly partitioned by event date, and
each micro-batch reads and rewrites only the affected partitions.
"""
