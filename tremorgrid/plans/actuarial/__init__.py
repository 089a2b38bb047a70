"""Fitted models of frequency, severity, take-up and annual loss."""
