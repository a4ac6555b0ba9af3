"""Structured Streaming jobs for data that needs lower latency than the daily batch run."""
