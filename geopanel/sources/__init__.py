"""Readers for the input feeds and tables, and writers for results."""
