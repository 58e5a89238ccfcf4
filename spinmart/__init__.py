"""A Spark data warehouse for music listening data: JSON ingestion, a star schema and downstream jobs."""

__version__ = "0.1.0"
