"""Ingest and export incident records between raw CSV extracts and typed tables."""
