"""Structured Streaming jobs. No job sets a watermark, because reviews arrive months late and must not be dropped."""
