"""Cleaning jobs and reports composed from the functions and operators."""
