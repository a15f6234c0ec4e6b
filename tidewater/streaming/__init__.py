"""Structured Streaming versions of the trading jobs."""
