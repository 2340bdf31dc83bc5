"""Structured Streaming jobs: the enriched log, fuel-theft alerts with
per-device state, and feed monitoring."""
