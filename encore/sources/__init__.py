"""Readers for the raw inputs: tables, report lines, attribute lists and files."""
