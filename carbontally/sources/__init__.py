"""Ingestion and storage of raw tables, CSV exports and region records."""
