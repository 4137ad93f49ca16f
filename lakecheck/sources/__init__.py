"""Readers and writers: metastore relations, listings, logs and artifacts."""
