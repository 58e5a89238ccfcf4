"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a streaming DataFrame and a warehouse, and returns a writer for ``runner.start``. Late
events are never dropped, and reprocessing a micro-batch after a restart is idempotent.
"""
