"""Catalogue management: data quality, maintenance, browsing and source reconciliation."""
