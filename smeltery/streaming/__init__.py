"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

No job sets a watermark: order lines can arrive months late and must still be counted.
"""
