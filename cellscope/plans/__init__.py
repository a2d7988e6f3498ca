"""Whole jobs composed from the operators: load, publish, verify, view, upsert."""
