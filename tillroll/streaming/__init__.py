"""Structured Streaming jobs over a folder where CSV files of invoice lines land."""
