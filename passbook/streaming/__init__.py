"""Structured Streaming jobs: ingest landed lines as they arrive, keep monthly
category spend current, and alert on outlier spend."""
