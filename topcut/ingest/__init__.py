"""Ingestion of fetched pages and scraped rows into clean tournaments, appearances and species."""
