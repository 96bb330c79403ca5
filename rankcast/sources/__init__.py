"""Readers and writers for input tables, directory trees, CSV exports and the warehouse."""
