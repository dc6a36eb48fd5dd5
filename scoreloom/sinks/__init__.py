"""Sinks for writing documents and tables."""
