"""Raw data sources: declared schemas, CSV I/O and ingestion into the raw layer."""
