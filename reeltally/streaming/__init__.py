"""Streaming jobs that incrementally update stored results as files are added to a raw table.

Arbitrarily late data must still be processed, so no job uses a watermark, which would drop it.
Each job persists its state in its own directory, as tables or in Spark's state store.
"""
