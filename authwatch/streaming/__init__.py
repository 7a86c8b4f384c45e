"""Structured Streaming jobs: continuous ingest, alerts, blacklisting,
blacklist flags and running summaries."""
