"""Continuous loads of feed lines with Structured Streaming."""
