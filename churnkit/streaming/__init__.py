"""Structured Streaming jobs over the payment log."""
