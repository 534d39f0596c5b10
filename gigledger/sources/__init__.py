"""Readers and writers for tables, raw files and intermediate results."""
