"""Batch sources and sinks, the ingest manifest and the lakehouse layout."""

from shoreline.sources.io import as_text, read_raw, read_table, register_table, stamp_audit, write_table
from shoreline.sources.layout import Lakehouse, shared_root
from shoreline.sources.manifest import land_all, load_manifest

__all__ = ["as_text", "read_raw", "read_table", "register_table", "stamp_audit", "write_table", "Lakehouse", "shared_root",
           "land_all", "load_manifest"]
