"""Streaming jobs that incrementally update stored tables as logs arrive.

Records can arrive days late and must still be counted, so no job here uses a watermark. A state
store could then never evict entries, so each job instead persists its state as date-partitioned
Parquet. A micro-batch overwrites only the affected dates, and reads either the affected
five-minute buckets or an aggregated summary of those dates.
"""
