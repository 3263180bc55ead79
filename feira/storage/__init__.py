"""Warehouse storage: layered schemas of versioned Parquet tables that are never overwritten in place."""
