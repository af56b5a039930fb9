"""Structured Streaming jobs: continuous N-Quads ingest, running aggregates, TriG conversion."""
