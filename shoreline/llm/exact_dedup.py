"""Exact deduplication by progressive refinement.

Texts can only be equal if their lengths are, then their first characters, then their full
digests. Each step looks closer at the rows that the step before left in groups, so full
contents are hashed only where a row may have a copy. The first two steps hand on a bitmap of
fixed size rather than a table of groups: rows are never moved to be ruled out, and a chance
collision in the bitmap costs one needless digest, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import free_names, sheltered, stored, whole_text

#: Slots of a bitmap: 2^27 bits are 16 MB, in pages of 2^15 bits.
SLOTS = 2**27
PAGE = 2**15


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def _repeated(rows: DataFrame, key: Column) -> DataFrame:
    """A bitmap of the slots that more than one row's key falls into: at most 4096 rows of 4 KB."""
    slots = rows.groupBy(_slot(key).alias("slot")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    page = F.floor(F.col("slot") / PAGE).alias("page")
    return slots.groupBy(page).agg(F.bitmap_construct_agg(F.col("slot") % PAGE).alias("bits"))


def _may_repeat(rows: DataFrame, key: Column, bitmap: DataFrame, flag: str) -> DataFrame:
    """Add whether the row's key falls into a repeated slot."""
    page, bits = free_names(rows, "page", "bits")
    at = _slot(key) % PAGE
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return (
        rows.withColumn(page, F.floor(_slot(key) / PAGE))
        .join(F.broadcast(bitmap.select(F.col("page").alias(page), F.col("bits").alias(bits))), page, "left")
        .withColumn(flag, F.coalesce(F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1, F.lit(False)))
        .drop(page, bits)
    )


def _with_suspicion(docs: DataFrame, text_col: str, prefix: int, name: str) -> DataFrame:
    """Add whether a row may have a copy: its length and its first characters both fall into repeated slots."""
    first, second = free_names(docs, "same_length", "same_prefix")
    length = F.octet_length(whole_text(text_col))
    opening = _opening(text_col, prefix)
    rows = _may_repeat(docs, length, _repeated(docs, length), first)
    rows = _may_repeat(rows, opening, _repeated(rows.where(F.col(first)), opening), second)
    return rows.withColumn(name, F.col(first) & F.col(second)).drop(first, second)


def _opening(text_col: str, prefix: int) -> Column:
    return F.struct(F.octet_length(whole_text(text_col)), F.substring(whole_text(text_col), 1, prefix))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 256) -> DataFrame:
    """Add to every row the group of equal texts that it belongs to.

    keep_id: largest id of the group; group_size: its number of rows; kept: whether this row is
    the one that stays. A null text equals an empty one. Null ids are smaller than all others: a
    group that has only null ids gets keep_id null and keeps those rows. Rows that repeat both id
    and text are one document delivered twice and get the same marks (``drop_exact_duplicates``
    leaves one). Columns of these names in the input are replaced. An empty table gives an empty
    table.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    suspect, digest = free_names(docs, "suspect", "digest")
    text = whole_text(text_col)
    rows = _with_suspicion(docs, text_col, prefix, suspect)
    # A row without a copy gets a key of its own, so that such rows don't meet in one task.
    alone = F.concat(F.lit("-"), F.xxhash64(F.col(id_col), _opening(text_col, prefix)).cast("string"))
    rows = rows.withColumn(digest, F.when(F.col(suspect), F.sha2(text, 256)).otherwise(alone))

    # Stored, so that the planner knows its size: texts stay where they are unless the groups are too
    # many to broadcast. If they are, joining on the digest alone deals the groups out anew, which
    # lets adaptive execution split the rows of a digest that very many documents share.
    groups = stored(
        rows.where(F.col(suspect))
        .groupBy(F.octet_length(text).alias("length"), F.col(digest))
        .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .drop("length")
        .withColumn("grouped", F.lit(True))
    )
    (grouped,) = free_names(rows, "grouped")
    return (
        rows.join(groups.withColumnRenamed("grouped", grouped), digest, "left")
        .withColumn("keep_id", F.when(F.col(grouped), F.col("keep_id")).otherwise(F.col(id_col)))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .select(*docs.columns, "keep_id", "group_size", "kept")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 256) -> DataFrame:
    """The documents with one row left of every group of equal texts, that with the largest id.

    Only rows that may have a copy are moved; tasks leave one of each text before they pass it on.
    """
    renamed, roles, own = sheltered(docs, id_col=id_col, text_col=text_col)
    rows = _with_suspicion(renamed, roles["text_col"], prefix, "suspect")
    # Ids stand in a structure, since a null on its own would never be the largest.
    last = F.max_by(F.struct(*renamed.columns), F.struct(roles["id_col"])).alias("last")
    repeated = rows.where("suspect").groupBy(F.sha2(whole_text(roles["text_col"]), 256).alias("digest")).agg(last)
    return rows.where("NOT suspect").select(own).unionByName(repeated.select("last.*").select(own))
