"""Structured Streaming versions of the ingestion and aggregation jobs, for continuously arriving files.

Each job checkpoints under its target directory, so restarting it with the same target resumes without losing or
duplicating input. No job uses a watermark, so late data is never dropped.
"""
