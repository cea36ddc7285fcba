"""Declared schemas, readers and writers for the retail tables."""
