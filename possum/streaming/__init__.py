"""Structured Streaming jobs: catch-up loads, hourly revenue, sessions, dedup, enrichment."""
