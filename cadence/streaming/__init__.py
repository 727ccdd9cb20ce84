"""Structured Streaming jobs: continuous ingest of landed pages, the latest
state of every issue, and continuously maintained per-rule metrics."""
