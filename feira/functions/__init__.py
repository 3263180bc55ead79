"""Reusable column expressions: each function takes columns and returns a column.

All of them run in the JVM, and none depends on the session time zone.
"""
