"""Readers and writers for views, the mapping sheet, server exports and stored tables."""
