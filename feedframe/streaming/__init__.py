"""Structured Streaming sources, replay-safe per-batch sinks and streaming jobs."""
