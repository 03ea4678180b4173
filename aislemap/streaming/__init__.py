"""Structured Streaming jobs that incrementally update stored tables as log events arrive.

Device clocks can be off by years and rows can arrive weeks late, so the streams use no watermarks
and never drop late data. Writes are idempotent: each carries its batch ID, and tables skip batches
they have already committed. Restarting from a checkpoint neither loses nor double-counts rows.
"""
