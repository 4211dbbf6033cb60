"""Readers: the typed tables, text folders, line streams and CSV tables."""
