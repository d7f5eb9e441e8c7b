"""Readers and writers for input tables, raw CSV and JSON, and job outputs."""
