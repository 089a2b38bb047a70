"""Data ingestion and export: service feeds, CSV exchange, boundary layers and the combined catalogue."""
