"""Mix the sources of a corpus to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.common import WORD, free_names, sheltered, stored, whole_text


def word_count(text_col: str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Divide ``share`` times the total size over the sources by weight.

    ``sizes`` has one row per source: source, source_size. Sources in code-point order, null last,
    take the weights in turn. No source gets more than ``most`` times its size; what it can't take
    goes to the others by weight. That is a water level: each source gets its weight times the
    level or its limit, whichever is less. Sorted by limit / weight, sources are full up to the
    first whose limit lies above the level that is left for it and those after it.
    """
    # The windows hold one row per source.
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("fills_at", "turn")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return (
        sizes.withColumn("turn", F.row_number().over(in_order))
        .withColumn("weight", F.get(listed, (F.col("turn") - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("left_over", F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left_over") / F.sum("weight").over(onwards))
        .withColumn("water", F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least("limit", F.col("water") * F.col("weight")), "limit"))
        .select("source", "source_size", "target")
    )


def repetitions(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add how often the mix takes each document.

    size: words of the text; source_size: words of its source; target: words that the mix wants
    of the source; copies: floor(target / source_size), plus one with the probability of the
    fraction. The draw is a hash of seed, id and text, so a rerun takes the same documents. Null
    texts have size 0; a null source is a source; a source without words has target 0 and gives no
    copies. Rows repeated whole share one draw. Columns of these names in the input are replaced.
    """
    made = ("size", "source_size", "target", "copies")
    docs = docs.drop(*made)
    sized = docs.withColumn("size", word_count(text_col))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    (of,) = free_names(sized, "mixed_source")
    targets = stored(source_targets(sizes, weights, share, most).withColumnRenamed("source", of))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11) * F.lit(2.0**-53)
    return (
        sized.join(targets, sized[source_col].eqNullSafe(targets[of]), "left")
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long"))
        .select(*docs.columns, *made)
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """The mixed corpus: every document as many times as ``repetitions`` says, with the input's columns."""
    renamed, roles, own = sheltered(docs, id_col=id_col, text_col=text_col, source_col=source_col)
    counted = repetitions(renamed, weights, **roles, **options)
    return counted.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(own)
