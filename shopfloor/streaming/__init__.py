"""Structured Streaming jobs over a folder where sensor files land."""
