"""Incremental ingest: file streams into bronze, schema drift rescue, change-feed apply."""
