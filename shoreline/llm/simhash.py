"""Near-duplicate detection with SimHash fingerprints compared exactly.

Each text gets a 64-bit fingerprint: the majority of the hashes of its word shingles, bit by bit.
Similar texts differ in few bits. All pairs of fingerprints within the radius are found, none is
left to chance: two fingerprints that differ in at most r bits agree on at least one of r + 1
parts, so the fingerprints are dealt out by each part's value, and those that meet are compared
in tiles with exclusive-or and bit counts. Tiles are sorted by the fingerprints' own bit counts,
and pairs of tiles whose counts differ by more than the radius are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import SPACES, one_of_each, sheltered, stored, whole_text
from shoreline.operators.components import components

BITS = 64
SEED = 42
#: Fingerprints on each side of a comparison.
TILE = 512
#: A part's value that more fingerprints share is dealt out to several tasks.
SLICE = 4096

_SPACES = re.compile(SPACES.encode())
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Hashes whose bits are counted at once, to bound the memory that a long text takes.
_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased. A bit is set if it is set in over half the hashes.
    """
    words = [w for w in _SPACES.split(text.encode().translate(_LOWER)) if w]
    if not words:
        return 0
    joined = b" ".join(words)
    starts, at = [0], 0
    for word in words:
        at += len(word) + 1
        starts.append(at)
    n = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[min(shingle, len(words)) :])), "<u8", n)
    ones = sum(
        np.unpackbits(hashes[i : i + _AT_ONCE].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for i in range(0, n, _AT_ONCE)
    )
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text_col: str = "text", name: str = "simhash") -> DataFrame:
    """Add each text's fingerprint as a signed 64-bit number. A null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t, shingle) for t in texts), "<u8", len(texts))
            yield pd.Series(prints.view("<i8"))

    return docs.withColumn(name, simhash(whole_text(text_col)))


def _close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of the given fingerprints that differ in at most ``radius`` bits."""
    counts = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order]
    left, right = [prints[:0]], [prints[:0]]
    for i in range(0, len(prints), TILE):
        a = prints[i : i + TILE]
        reach = counts[min(i + TILE, len(prints)) - 1] + radius
        for j in range(i, len(prints), TILE):
            if counts[j] > reach:
                break
            b = prints[j : j + TILE]
            x, y = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
            own = x < y if i == j else slice(None)
            left.append(a[x[own]])
            right.append(b[y[own]])
    return np.concatenate(left), np.concatenate(right)


def close_pairs(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links a, b between different fingerprints that differ in at most ``radius`` bits.

    ``prints`` has one column, simhash, without repeats, and should be a stored table, for it is
    read twice. A link may come more than once. A fingerprint has at most 2080 others within
    2 bits, so that the links grow with the fingerprints, not with their square.
    """
    edges = np.linspace(0, BITS, radius + 2).astype(int).tolist()
    parts = [
        F.struct(F.lit(k).alias("part"), F.shiftrightunsigned("simhash", a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    dealt = prints.select("simhash", F.inline(F.array(*parts)))

    # Where a value is shared by many, its fingerprints fall into slices, and each task compares
    # two slices.
    large = stored(
        dealt.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SLICE)
        .select("part", "value", F.ceil(F.col("n") / SLICE).cast("int").alias("slices"))
    )
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("simhash"), slices).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), slices - 1), lambda k: F.struct(F.least(own, k).alias("first"), F.greatest(own, k).alias("second")))
    groups = (
        dealt.join(large, ["part", "value"], "left")
        .select("part", "value", "simhash", F.inline(pairs))
        .groupBy("part", "value", "first", "second")
        .agg(F.collect_list("simhash").alias("prints"))
        .where(F.size("prints") > 1)
        .select("prints")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in batch["prints"]:
                a, b = _close_pairs(np.asarray(group, "<i8").view("<u8"), radius)
                if len(a):
                    yield pd.DataFrame({"a": a.view("<i8"), "b": b.view("<i8")})

    return groups.mapInPandas(compare, "a long, b long")


def fingerprint_groups(printed: DataFrame, radius: int = 2, id_col: str = "doc_id") -> DataFrame:
    """Add the component_id and component_print described at ``near_duplicates`` to rows that have their simhash.

    The input is read twice: store it first if its fingerprints cost more than its columns weigh.
    """
    # Copies share a fingerprint; from here on each counts once.
    prints = stored(printed.groupBy("simhash").agg(F.min(id_col).alias("least")))
    labels = components(close_pairs(prints.select("simhash"), radius), stored).withColumnRenamed("node", "simhash")
    grouped = prints.join(labels, "simhash", "left").withColumn("label", F.coalesce("label", "simhash"))
    smallest = stored(grouped.groupBy("label").agg(F.min("least").alias("component_id")))
    made = ("component_id", "component_print")
    found = stored(grouped.join(smallest, "label").select("simhash", "component_id", F.col("label").alias("component_print")))
    own = [c for c in printed.columns if c.lower() not in made]
    return printed.select(own).join(found, "simhash", "left").select(*own, *made)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add every document's fingerprint and group.

    simhash: the fingerprint; component_id: smallest id among the documents that can be reached
    over links of at most ``radius`` differing bits, the document itself included. Documents
    without words share fingerprint 0. Null ids count as missing; a group of them alone gets
    null. component_print: smallest fingerprint of the group, which tells groups apart even where
    ids are missing or repeated. Columns of these names in the input are replaced. An empty table
    gives an empty table.
    """
    return fingerprint_groups(with_fingerprint(docs.drop("simhash"), shingle, text_col), radius, id_col)


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one left of every group: that with the smallest id.

    Of a group's rows that repeat this id, or that all lack one, one stays.
    """
    renamed, roles, own = sheltered(docs, id_col=id_col, text_col=text_col)
    printed = stored(with_fingerprint(renamed, shingle, roles["text_col"]))
    marked = fingerprint_groups(printed, radius, roles["id_col"])
    first = marked.where(F.col(roles["id_col"]).eqNullSafe(F.col("component_id")))
    return one_of_each(first, "component_print").select(own)
