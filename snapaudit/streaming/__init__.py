"""Structured Streaming jobs that keep the audit current as snapshots and downloads arrive."""
