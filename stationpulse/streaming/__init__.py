"""Structured Streaming jobs: incremental, checkpointed ingestion and
continuously maintained state over arriving readings and feed files."""
