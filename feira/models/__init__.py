"""Warehouse table definitions: the layered models and the entities shared across reports."""
