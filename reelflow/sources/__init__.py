"""Readers: the input tables, the record topic, chart pages, the snapshot table."""
