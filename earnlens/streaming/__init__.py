"""Streaming queries that incrementally update tables as files land.

No stream uses a watermark, because late rows must always be included. Results are independent of
arrival order, duplicate deliveries, micro-batch boundaries and restarts.
"""
