"""Ingest CSV into typed tables and audit the loaded data."""
