"""Structured Streaming jobs that keep the warehouse up to date.

Each takes a streaming DataFrame and returns a :class:`~starmart.streaming.job.StreamJob`. None sets
a watermark, because sales can arrive months late and must not be dropped.
"""
