"""Readers: the landed tables, landing files, raw text lines and malformed records."""
