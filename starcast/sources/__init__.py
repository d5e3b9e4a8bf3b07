"""Readers and writers: input tables, JSON Lines, CSV files, the change feed and stored outputs."""
