"""Readers: stored tables, raw CSV lines and typed ingestion."""
