"""Test how fingerprints follow edits: give each document an ending from the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.common import stored, whole_text
from shoreline.llm.weighted_sampling import likeness, samples, word_counts

#: Documents are put in order in so many ranges of ids, each of which one task sorts.
RANGES = 500
KEY = ["at", "mark"]


def in_order(docs: DataFrame) -> DataFrame:
    """Add to each document the key of the next one: next_at, next_mark; the last one's is the first.

    ``docs`` has one row for each key (at, mark).
    """
    found = docs.select(F.percentile_approx("at", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).first()[0]
    edges = F.array(*map(F.lit, sorted(set(found or [])))).cast("array<bigint>")
    ranged = docs.withColumn("range", F.size(F.filter(edges, lambda edge: edge <= F.col("at"))))
    # One row for each range.
    by_range = Window.orderBy("range")
    heads = ranged.groupBy("range").agg(F.min(F.struct(*KEY)).alias("head"))
    after = F.coalesce(F.lead("head").over(by_range), F.first("head").over(by_range))
    heads = stored(heads.select("range", after.alias("after")))
    following = F.lead(F.struct(*KEY)).over(Window.partitionBy("range").orderBy(*KEY))
    linked = ranged.withColumn("next", following).join(heads, "range").withColumn("next", F.coalesce("next", "after"))
    return linked.select(*docs.columns, F.col("next.at").alias("next_at"), F.col("next.mark").alias("next_mark"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, its edited text and the next document.

    In the edited text the last quarter of the characters is replaced by the first as many of the
    next document in order of ids. Returns a row for each row of the input: the id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. Null texts count as
    empty. Null ids come first, and documents that share an id follow each other in a fixed order.
    Rows that repeat both id and text are one document in that order and get the same result. A
    document alone is followed by itself.
    """
    keyed = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("at"),
        F.xxhash64(whole_text(text_col)).alias("mark"),
        F.col(id_col).alias("id"),
        whole_text(text_col).alias("text"),
    )
    sizes = keyed.groupBy(*KEY, "id").agg(F.max(F.length("text")).alias("n_chars"), F.count(F.lit(1)).alias("rows"))
    order = stored(in_order(sizes))

    # Whole texts move once: both joins below read them dealt out by the same key.
    texts = keyed.select(*KEY, "text").dropDuplicates(KEY)
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    wanted = order.select(F.col("next_at").alias("at"), F.col("next_mark").alias("mark"), F.struct(*KEY).alias("into"), "n_chars", cut.alias("cut"))
    endings = texts.join(wanted, KEY).select(
        "into.*", (F.col("n_chars") - F.col("cut")).cast("int").alias("stays"), F.substring("text", F.lit(1), F.col("cut")).alias("ending")
    )
    edited = texts.join(endings, KEY).withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("stays")), "ending"))
    # The part that both versions share ends where a word does, so that it can be counted once.
    shared = F.regexp_extract(F.substring("text", F.lit(1), F.col("stays")), r"(?s)\A(.*[\x20\x09-\x0D])", 1)
    from_there = F.length("shared") + 1
    cut_up = edited.withColumn("shared", shared).select(
        *KEY, "shared", F.substring("text", from_there, F.length("text")).alias("old"), F.substring("edited", from_there, F.length("edited")).alias("new")
    )
    counts = word_counts(cut_up, KEY, text=["shared", "old"], edited=["shared", "new"])
    both = samples(counts, KEY, "word", "text", "edited")
    digests = edited.select(*KEY, F.sha2("edited", 256).alias("edited_sha256"))
    prints = stored(both.join(digests, KEY).join(order, KEY))

    following = prints.select(F.col("at").alias("next_at"), F.col("mark").alias("next_mark"), F.col("text").alias("next_text"))
    return (
        prints.join(following, ["next_at", "next_mark"])
        .withColumn("row", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))))
        .select(
            F.col("id").alias(id_col),
            F.col("n_chars").cast("long").alias("n_chars"),
            "edited_sha256",
            F.col("text").alias("fingerprint"),
            F.col("edited").alias("edited_fingerprint"),
            likeness(F.col("text"), F.col("edited")).alias("near_edited"),
            likeness(F.col("text"), F.col("next_text")).alias("near_next"),
        )
    )
