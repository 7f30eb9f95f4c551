"""Readers for raw input files and tables, and writers for job outputs."""
