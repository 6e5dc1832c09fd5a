"""Structured Streaming jobs: exposure monitor, keyed upserts and arriving-row validation."""
