"""Ingest crawl files into the listing history: file selection, reading, cleaning and repair."""
