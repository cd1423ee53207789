"""Declared schemas and readers of the landed tables."""
