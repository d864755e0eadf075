"""Readers for the ingest tables, CSV text, landed files and message streams."""
