"""Structured Streaming sources, sinks and triggers used by the pipelines."""
