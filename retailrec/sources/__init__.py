"""Schemas, readers and writers for input, staging and published tables."""
