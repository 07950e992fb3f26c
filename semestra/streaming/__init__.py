"""Structured Streaming jobs that update tables incrementally as rows arrive.

No job uses a watermark, because portal rows can arrive weeks late and must still be counted.
Aggregations keep one state entry per key off-heap in RocksDB; deduplication checks incoming rows
against its output table.
"""
