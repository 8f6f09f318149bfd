"""Reusable DataFrame transformations, independent of where tables are read or written."""
