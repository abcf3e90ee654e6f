"""Readers and writers for input tables, medallion layers and incrementally maintained tables."""
