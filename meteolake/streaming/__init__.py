"""Structured Streaming versions of ingestion, cleaning, the daily rollup and late-row detection."""
