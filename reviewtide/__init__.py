"""Product review analytics on Apache Spark: ingest posts, label their sentiment, and report product issues."""

__version__ = "0.1.0"
