"""Structured Streaming jobs: live window counts, ingest landing and event replay."""
