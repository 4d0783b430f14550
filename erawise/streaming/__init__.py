"""Structured Streaming jobs over live messages."""
