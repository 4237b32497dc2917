"""Manifest-driven batch landing.

A manifest is an ordered list of entries ``{"source", "destination", "folder"}``.
Each source is read with its own column names, every value as text, and written
as Parquet to ``<root>/<folder>/<destination>``, replacing what was there. One
write job per entry, in manifest order; nothing is cleaned, typed, filtered or
deduplicated.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.sources.io import as_text, read_raw, write_table


def load_manifest(text: str) -> list[dict[str, str]]:
    entries = json.loads(text)
    for e in entries:
        missing = {"source", "destination", "folder"} - set(e)
        if missing:
            raise ValueError(f"manifest entry {e} lacks {sorted(missing)}")
    return entries


def land_all(spark: SparkSession, manifest: Sequence[Mapping[str, str]], source_root: str, target_root: str,
             source_format: str = "csv") -> DataFrame:
    """Land every manifest entry; return (feed, rows_written) read back from the destinations."""
    counts = []
    for entry in manifest:
        src = f"{source_root.rstrip('/')}/{entry['source']}"
        dst = f"{target_root.rstrip('/')}/{entry['folder']}/{entry['destination']}"
        landed = write_table(as_text(read_raw(spark, src, fmt=source_format)), dst)
        feed = entry.get("feed") or entry["source"].rsplit("/", 1)[-1].split(".", 1)[0]
        counts.append(landed.agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(feed).alias("feed"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
