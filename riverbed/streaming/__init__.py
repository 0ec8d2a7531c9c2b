"""Structured Streaming jobs: running and windowed word counts, the per-token
changelog, greeting and blocklist streams, and the telemetry fan-out."""
