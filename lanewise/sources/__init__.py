"""Readers and writers for raw extracts, stored tables, CSV files and shared scratch space."""
