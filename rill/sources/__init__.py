"""Readers for the raw inputs: stored tables, delimited text, queue records."""
