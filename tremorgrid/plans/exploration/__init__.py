"""Exploratory analysis of the catalogue: statistics, distributions, major earthquakes and approximate aggregates."""
