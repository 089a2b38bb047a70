"""Earthquake clustering: aftershocks, sequences and zones."""
