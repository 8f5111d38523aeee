"""Structured Streaming jobs: continuous ingestion, alerts, hourly partials and incident state."""
