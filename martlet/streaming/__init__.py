"""Continuously maintained results with Structured Streaming."""
