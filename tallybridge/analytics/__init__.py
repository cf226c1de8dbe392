"""Rollups, indicators and summary statistics over the server's data values."""
