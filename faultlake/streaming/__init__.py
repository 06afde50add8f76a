"""Structured Streaming jobs.

Each job takes a stream and a destination and returns a `DataStreamWriter`; the caller configures the checkpoint and
trigger. No job sets a watermark, because runs can arrive weeks late and must not be dropped. All writes are
idempotent, so replaying a micro-batch after a restart does not change the result.
"""
