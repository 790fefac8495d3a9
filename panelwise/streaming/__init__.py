"""Structured Streaming jobs that keep the snapshot and the audit store current."""
