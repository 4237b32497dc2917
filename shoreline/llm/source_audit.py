"""Measure how far the sources of each language differ in the words they use.

Every task sorts pointers to the starts of words, not the words: it reads the bytes of an Arrow
text column in place and orders the pointers by slices of eight bytes, splitting runs of equal
slices by the next eight until the words end. Equal runs are terms, and tell in how many texts and
how often each source uses them. Spark adds up the tasks' counts; shares and divergences are exact
whole-number arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.common import stored, whole_text

#: Shares are counted in billionths.
SCALE = 1_000_000_000
#: Texts are sorted in portions of about this many bytes.
PORTION = 8 << 20
#: Sources on each side of a block of divergences.
BLOCK = 64

#: What each byte of a text becomes: letters A-Z lower-case, bytes of other characters themselves,
#: and what can't stand in a term 0.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def _pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every term. Terms end with their text."""
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends = np.r_[inside[:-1] & (~inside[1:] | begins[1:]), inside[-1:]]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _terms(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the pointers by their terms. Returns each pointer's term number and one pointer for each term."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    slices = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    term = np.zeros(len(start), np.int64)
    example = np.zeros(0, np.int64)
    # Pointers still to be told apart, the run each is in, and how many bytes are compared already.
    left, run, depth = np.arange(len(start)), np.zeros(len(start), np.int64), 0
    while len(left):
        at = start[left] + depth
        beyond = (8 * (8 - np.minimum(end[left] - at, 8))).astype(np.uint64)
        key = slices[at].astype(np.uint64) >> beyond << beyond
        order = np.argsort(key, kind="stable")
        if depth:
            order = order[np.argsort(run[order], kind="stable")]
        key, run, left = key[order], run[order], left[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (run[1:] != run[:-1])]
        run = np.cumsum(new) - 1
        # Terms hold no zero byte. A slice that has some tells where the term ends; one without may go on.
        done = end[left] - start[left] < depth + 8
        first = new & done
        number = len(example) + np.cumsum(first) - 1
        term[left[done]] = number[done]
        example = np.r_[example, left[first]]
        left, run, depth = left[~done], run[~done], depth + 8
    return term, example


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and texts of each term by language and source."""
    for batch in batches:
        step = max(1, int(batch.num_rows * PORTION / max(batch.nbytes, 1)))
        for i in range(0, batch.num_rows, step):
            yield _count_batch(batch.slice(i, step))


def _count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    text = batch.column("text").cast(pa.large_string())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = _FOLDED[raw]
    start, end = _pointers(data, offsets)
    term, example = _terms(data, start, end)
    owner = np.searchsorted(offsets, start, "right") - 1
    groups = pd.MultiIndex.from_arrays([batch.column("lang").to_pandas(), batch.column("source").to_pandas()])
    group, names = groups.factorize()
    # Once for each text and term, then for each group and term.
    pair, times = np.unique(term * len(text) + owner, return_counts=True)
    key = pair // len(text) * len(names) + group[pair % len(text)]
    order = np.argsort(key, kind="stable")
    key, times = key[order], times[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    texts = np.diff(np.r_[first, len(key)])
    uses = np.add.reduceat(times, first) if len(key) else times
    word, who = example[key[first] // len(names)], key[first] % len(names)
    lang, source = (pa.array(names.get_level_values(i), pa.string()).take(pa.array(who)) for i in (0, 1))
    columns = [lang, source, _strings(data, start[word], end[word]), pa.array(uses, pa.int64()), pa.array(texts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "texts"])


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The stretches of the data from start to end as an Arrow column."""
    offsets = np.r_[0, np.cumsum(end - start)]
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Uses of every term by lang and source, and the texts that have it: lang, source, term, n, texts.

    A term is a run of letters A-Z, lower-cased, and characters beyond ASCII. Nulls count as empty.
    """
    read = docs.select(whole_text(text_col).alias("text"), whole_text(lang_col).alias("lang"), whole_text(source_col).alias("source"))
    counted = read.mapInArrow(_count_terms, "lang string, source string, term string, n long, texts long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """One more than a term's share in billionths, with one use added to each. Decimals keep large products exact."""
    uses, all_uses = (count + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)")
    return 1 + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * uses, all_uses)


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the divergences of all pairs from two blocks of sources over a batch of terms.

    A term gives the shares of the sources that use it. The others have the share of an unused one.
    """
    for batch in batches:
        for key, rows in batch.groupby(["lang", "block", "other"], sort=False):
            sides = []
            for unused, places, shares in (("unused", "places", "shares"), ("other_unused", "other_places", "other_shares")):
                table = np.repeat(np.array([rows[unused].iloc[0]], np.int64), len(rows), axis=0)
                table[np.repeat(np.arange(len(rows)), rows[places].map(len)), np.concatenate(rows[places].to_numpy())] = np.concatenate(rows[shares].to_numpy())
                sides.append(table)
            left, right = sides
            sums = np.stack([((own[:, None] - right) ** 2 // right).sum(axis=0) for own in left.T])
            place, other = np.indices(sums.shape)
            names = dict(zip(("lang", "block", "other"), key))
            yield pd.DataFrame({**names, "place": place.ravel(), "other_place": other.ravel(), "value": sums.ravel(), "terms": len(rows)})


def source_divergence(
    docs: DataFrame, least_texts: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Compare the sources of each language by their words: lang, source, part, item, value, rank.

    A language keeps the terms that at least ``least_texts`` of its texts have. With p and q the
    shares of a term, smoothed and in billionths plus one, the divergence is floor((p - q)^2 / q).
    Part ``pair`` has a row for each other source of the language, with the divergence from it over
    all kept terms. Part ``term`` has the source's own terms that are more common there than in the
    whole language, the ``top`` of them that diverge most from it. Ties are ranked by item.

    Null texts, languages and sources count as empty. A source without any term still has its
    pairs; a source that is alone in its language has none. An empty table gives an empty table.
    """
    counts = term_counts(docs, text_col, lang_col, source_col)
    kept = stored(
        counts.groupBy("lang", "term")
        .agg(F.sum("texts").alias("texts"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("texts") >= least_texts)
        .drop("texts")
    )
    used = kept.select("lang", "term", "lang_n", F.inline("uses"))
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stored(
        docs.select(whole_text(lang_col).alias("lang"), whole_text(source_col).alias("source")).distinct()
        .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .select("*", F.floor(number / BLOCK).cast("int").alias("block"), (number % BLOCK).alias("place"))
        .withColumn("unused", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1))
    )
    shares = used.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    lang_share = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    own = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "share", lang_share.alias("lang_share"))
    own = own.where("share > lang_share").withColumn("value", _divergence(F.col("share"), F.col("lang_share")))

    # Terms meet blocks of sources, so that a task's sums stay small however many sources there are.
    blocks = sources.groupBy("lang", "block").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "unused"))), lambda s: s["unused"]).alias("unused"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("block", "place", "share")).alias("uses"))
    facing = _facing_blocks(by_term, blocks)
    summed = facing.mapInPandas(_add_up, "lang string, block int, other int, place int, other_place int, value long, terms long")
    summed = summed.groupBy("lang", "block", "place", "other", "other_place").agg(F.sum("value").alias("value"), F.sum("terms").alias("seen"))
    left = sources.select("lang", "source", "terms", "block", "place", "unused")
    right = sources.select("lang", F.col("source").alias("item"), F.col("block").alias("other"), F.col("place").alias("other_place"), F.col("unused").alias("other_unused"))
    rest = (F.col("terms") - F.coalesce("seen", F.lit(0))) * _divergence(F.col("unused"), F.col("other_unused"))
    pairs = (
        left.join(right, "lang").where("source != item")
        .join(summed, ["lang", "block", "place", "other", "other_place"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("value", F.lit(0)) + rest).alias("value"))
    )

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    own = own.drop("share", "lang_share").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(own)


def _facing_blocks(by_term: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each term with every two blocks of sources of which at least one uses it."""
    other = blocks.select("lang", F.col("block").alias("other"), F.col("unused").alias("other_unused"))
    faced = by_term.join(blocks.join(other, "lang"), "lang")
    faced = faced.withColumn("own", F.filter("uses", lambda u: u["block"] == F.col("block")))
    faced = faced.withColumn("facing", F.filter("uses", lambda u: u["block"] == F.col("other")))
    return faced.where("size(own) + size(facing) > 0").select(
        "lang", "block", "other", "unused", "other_unused",
        F.col("own.place").alias("places"), F.col("own.share").alias("shares"),
        F.col("facing.place").alias("other_places"), F.col("facing.share").alias("other_shares"),
    )
