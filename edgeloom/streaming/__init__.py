"""Structured Streaming consumers that incrementally update a graph's tables."""
