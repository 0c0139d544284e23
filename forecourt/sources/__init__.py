"""Readers and writers for input tables, CSV files, databases and output tables."""
