"""Structured Streaming versions of the incremental jobs.

Each stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with an idempotent keyed merge, so a restarted stream
neither loses nor double-applies rows.
"""
