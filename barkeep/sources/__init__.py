"""Data sources: input tables, JSON documents, landed files and the quote service."""
