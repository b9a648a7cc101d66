"""Readers and writers.  Every reader passes a declared schema."""
