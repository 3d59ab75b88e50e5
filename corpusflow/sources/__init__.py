"""Readers and writers for input datasets, XML dumps, JSON Lines, tables and change feeds."""
