"""Structured Streaming jobs that keep daily sales and settled payments current."""
