"""Seismic hazard scores and earthquake aggregates by province, district and grid cell."""
