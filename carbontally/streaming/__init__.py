"""Structured Streaming jobs that update warehouse tables as bills, usage and files arrive.

Exports can arrive months late and be redelivered, so no job uses a watermark. Late data is never
dropped, and results do not depend on arrival order or micro-batch boundaries.
"""
