"""Readers and writers for tables, message topics, CSV exports and saved models."""
