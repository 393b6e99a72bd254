"""Structured Streaming jobs: live ingest, stateful bar builders and feature-table sinks."""
