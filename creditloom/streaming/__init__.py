"""Incremental table maintenance with Structured Streaming or batch ingestion."""
