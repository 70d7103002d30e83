"""Readers and writers for input tables, lake tables, raw files, relational databases and remote feeds."""
