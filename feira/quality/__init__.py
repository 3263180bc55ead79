"""Data quality: declarative checks, schema contracts and failure reports."""
