"""Structured Streaming versions of the layer jobs.

Each job takes a streaming DataFrame and returns a writer, so the caller chooses the source, the
checkpoint and the trigger. No job uses a watermark, so late data is never dropped.
"""
