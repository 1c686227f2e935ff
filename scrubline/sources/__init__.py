"""Readers for the outcome tables, raw CSV text and CSV files, and the CSV sink."""
