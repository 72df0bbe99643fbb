"""Structured Streaming jobs: scoring the transaction topic and monitoring predictions."""
