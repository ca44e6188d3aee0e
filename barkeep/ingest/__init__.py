"""Ingestion jobs that modify the stored tables. Each is safe to rerun."""
