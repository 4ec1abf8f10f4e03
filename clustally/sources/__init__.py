"""Readers and writers for typed tables, text formats and stored results."""
