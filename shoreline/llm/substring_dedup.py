"""Remove passages that recur anywhere in a corpus, found by recompression.

Recompression replaces runs of a token, then pairs of neighbours, by new symbols, round after
round. Every symbol is named by a hash of what it stands for and a pair is joined or not by its
names alone, so tasks that never meet name equal passages alike, but for a few symbols at the
edges, which depend on what lies beyond. Each symbol carries the span of words that decided it.

A window is a given number of consecutive words. Its anchor is chosen among the highest symbols
decided inside it, so that equal windows have equal anchors at equal places. Spark then compares
anchors over the whole corpus, in three steps from coarse to fine:

1. anchors whose name occurs once rule out all their windows;
2. anchors that agree on all the words that their windows cover prove them repeated;
3. for the rest, at the edges of repeated passages, each window is compared by itself.

Equal texts are told apart from others by their digest and pass through steps 2 and 3 only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import free_names, stored, whole_text

#: Rounds in which pairs are joined. After five, a symbol spans about four words and a dozen decide it.
ROUNDS = 5
#: Texts are taken apart in portions of about this many bytes.
PORTION = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class _Symbols:
    """One round's symbols of several texts in a row.

    The words from ``low`` to before ``high`` decide a symbol. At the edge of a text these reach
    beyond it, so that no window holds them.
    """

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray  # whether a text starts here
    last: np.ndarray

    def before(self, i: np.ndarray) -> np.ndarray:
        return np.where(self.first[i], self.low[i] - 1, self.low[i - 1])

    def after(self, i: np.ndarray) -> np.ndarray:
        return np.where(self.last[i], self.high[i] + 1, self.high[np.minimum(i + 1, len(self.high) - 1)])


def _join_runs(s: _Symbols) -> _Symbols:
    """Name each run of one symbol by the symbol and its length. Both neighbours tell where it ends."""
    start = np.flatnonzero(np.r_[True, (s.name[1:] != s.name[:-1]) | s.first[1:]])
    end = np.r_[start[1:], len(s.name)] - 1
    length = (end - start + 1).astype(np.uint64)
    name = np.where(length > 1, _mixed(s.name[start] + length), s.name[start])
    return _Symbols(name, s.before(start), s.after(end), s.first[start], s.last[end])


def _join_pairs(s: _Symbols, turn: int) -> _Symbols:
    """Join every left symbol with a right one after it. A symbol's name says which of both it is."""
    right = _mixed(s.name + np.uint64(turn + 1)) >> np.uint64(63) == 1
    head = np.r_[~right[:-1] & right[1:] & ~s.last[:-1], False]
    stays = ~np.r_[False, head[:-1]]
    i = np.flatnonzero(stays)
    joined, lonely_left, lonely_right = head[i], ~head[i] & ~right[i], right[i]
    second = np.minimum(i + 1, len(s.name) - 1)
    name = np.where(joined, _mixed(_mixed(s.name[i]) + s.name[second]), s.name[i])
    low = np.where(lonely_right, s.before(i), s.low[i])
    high = np.where(joined, s.high[second], np.where(lonely_left, s.after(i), s.high[i]))
    return _Symbols(name, low, high, s.first[i], np.where(joined, s.last[second], s.last[i]))


def _least_in_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Place of the smallest value, the first of several, in each range; all ranges hold something."""
    # A value's upper half and its place in one number: the smallest of these tells the place.
    level = (values >> np.uint64(32) << np.uint64(32)) | np.arange(len(values), dtype=np.uint64)
    length, found, width = end - start, np.zeros(len(start), np.uint64), 1
    while True:
        now = np.flatnonzero((length >= width) & (length < 2 * width))
        found[now] = np.minimum(level[start[now]], level[end[now] - width])
        if not (length >= 2 * width).any():
            return (found & np.uint64(0xFFFFFFFF)).astype(np.int64)
        level = np.minimum(level[:-width], level[width:])
        width *= 2


class _Words:
    """Hashed words of several texts in a row, with hashes of any stretch of them."""

    def __init__(self, texts: Sequence[list[bytes]]) -> None:
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        n = int(self.starts[-1])
        self.name = np.fromiter((xxhash.xxh3_64_intdigest(w) for t in texts for w in t), np.uint64, n)
        powers = np.full(n + 1, _BASE)
        powers[0] = 1
        self.sums = np.r_[np.uint64(0), np.cumsum(self.name * np.cumprod(powers)[:n], dtype=np.uint64)]
        powers[1:] = _INVERSE
        self.shift = np.cumprod(powers)

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from start to before end, wherever they lie."""
        return _mixed((self.sums[end] - self.sums[start]) * self.shift[start] + (end - start).astype(np.uint64))

    def symbols(self) -> list[_Symbols]:
        """The symbols of all rounds, words first."""
        place = np.arange(len(self.name))
        first, last = np.zeros(len(place), bool), np.zeros(len(place), bool)
        filled = self.sizes > 0
        first[self.starts[:-1][filled]] = True
        last[self.starts[1:][filled] - 1] = True
        rounds = [_Symbols(self.name, place, place + 1, first, last)]
        rounds.append(_join_runs(rounds[0]))
        for turn in range(ROUNDS):
            rounds.append(_join_pairs(rounds[-1], turn))
        return rounds


def _anchors(words: _Words, window: int) -> tuple[np.ndarray, ...]:
    """For each stretch of windows with one anchor: text, first and last window, anchor's name, hash of all its words.

    Windows are numbered by their first word within the text.
    """
    counts = np.maximum(words.sizes - window + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + words.starts[text]
    low, high = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    name = np.zeros(len(at), np.uint64)
    left = np.arange(len(at))
    for s in reversed(words.symbols()):
        if not len(left):
            break
        start, end = np.searchsorted(s.low, at[left]), np.searchsorted(s.high, at[left] + window, "right")
        held = end > start
        now = left[held]
        if len(now):
            chosen = _least_in_ranges(_mixed(s.name), start[held], end[held])
            low[now], high[now], name[now] = s.low[chosen], s.high[chosen], s.name[chosen]
        left = left[~held]
    new = np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1]) | (text[1:] != text[:-1])] if len(at) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    final = np.r_[begin[1:], len(at)][: len(begin)] - 1
    # The words that decided the anchor tell more than its name does.
    name = _mixed(name[begin] + words.stretch(low[begin], high[begin]))
    whole = words.stretch(at[begin], at[final] + window)
    origin = words.starts[text[begin]]
    return text[begin], at[begin] - origin, at[final] - origin, name, whole


def _portions(texts: pd.Series) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of the texts, a portion at a time, with the number of texts before it."""
    held, size, done = [], 0, 0
    for text in texts:
        held.append(text.encode().split())  # parts at ASCII white space
        size += len(text)
        if size > PORTION:
            yield done, held
            done, held, size = done + len(held), [], 0
    if held:
        yield done, held


def _split(values: np.ndarray, owner: np.ndarray, n: int) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(owner, np.arange(1, n)))


_ANCHORS = "words long, first array<int>, last array<int>, name array<long>, whole array<long>"


def _anchor_udf(window: int):
    @F.pandas_udf(_ANCHORS)
    def anchors(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = []
            for _, portion in _portions(texts):
                words = _Words(portion)
                text, first, last, name, whole = _anchors(words, window)
                columns = {"first": first.astype(np.int32), "last": last.astype(np.int32), "name": name.view(np.int64), "whole": whole.view(np.int64)}
                parts.append(pd.DataFrame({"words": words.sizes, **{k: _split(v, text, len(portion)) for k, v in columns.items()}}))
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["words", "first", "last", "name", "whole"])

    return anchors


def _window_udf(window: int):
    @F.pandas_udf("name array<long>, at array<int>, content array<long>")
    def windows(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        """Hashes of the windows in the given stretches of each text: first and last window, anchor's name."""
        for texts, *stretches in batches:
            rows = []
            for done, portion in _portions(texts):
                words = _Words(portion)
                for i, origin in enumerate(words.starts[:-1].tolist()):
                    first, last, name = (column.iloc[done + i].astype(np.int64) for column in stretches)
                    counts = last - first + 1
                    at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                    content = words.stretch(at + origin, at + origin + window).view(np.int64)
                    rows.append((np.repeat(name, counts), at.astype(np.int32), content))
            yield pd.DataFrame(rows, columns=["name", "at", "content"])

    return windows


def _cut_udf():
    @F.pandas_udf("words long, removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        """Take the spans with the given first and last words out of each text."""
        for texts, *spans in batches:
            rows = []
            for text, first, last in zip(texts, *spans):
                words = text.encode().split()
                stays = np.ones(len(words), bool)
                for a, b in () if first is None else zip(first, last):
                    stays[a : b + 1] = False
                left = np.flatnonzero(stays).tolist()
                rows.append((len(words), len(words) - len(left), b" ".join([words[i] for i in left]).decode()))
            yield pd.DataFrame(rows, columns=["words", "removed", "kept"])

    return cut


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def repeated_spans(docs: DataFrame, window: int = 35, text_col: str = "text") -> DataFrame:
    """Spans of repeated windows in every text that has some: digest, spans (array of first, last word).

    ``digest`` is the first half of the text's SHA-256.
    """
    # One row for each different text, with the number of its copies.
    found = docs.select(_digest(whole_text(text_col)).alias("digest"), _anchor_udf(window)(whole_text(text_col)).alias("a"))
    texts = found.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.first("a").alias("a"))
    texts = stored(texts.where(F.size("a.name") > 0).select("digest", "copies", "a.*").withColumn("text_id", F.monotonically_increasing_id()))

    anchors = texts.select("text_id", "copies", F.inline(F.arrays_zip("first", "last", "name", "whole")))
    # Names that come more than once; mixed ones don't always have the same words around them.
    names = anchors.groupBy("name").agg(F.sum("copies").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1")
    # Stored before the join, as other tables below, so that Spark can split the rows of a name that comes very often.
    shared = stored(anchors.join(stored(names.select("name", "mixed")), "name"))
    covers = stored(
        shared.where("mixed").groupBy("name", "whole").agg(F.sum("copies").alias("n"), F.min(F.struct("text_id", "first", "last")).alias("place"))
    )

    # Texts with copies are repeated from end to end; only single ones need a closer look.
    single = shared.where("copies = 1")
    agreed = single.where("mixed").join(covers.where("n > 1").select("name", "whole"), ["name", "whole"])
    coarse = single.where("not mixed").unionByName(agreed).select("text_id", "first", (F.col("last") + window - 1).alias("last"))

    # Where a name has different words around it, windows are compared. One place stands for all that agree.
    wanted = covers.groupBy("place.text_id").agg(F.collect_list(F.struct("place.first", "place.last", "name")).alias("stretches"))
    wanted = texts.select("text_id", "digest").join(wanted, "text_id")
    keyed = docs.select(whole_text(text_col).alias("text"), _digest(whole_text(text_col)).alias("digest"))
    stretches = [F.col(f"stretches.{part}") for part in ("first", "last", "name")]
    hashed = keyed.dropDuplicates(["digest"]).join(wanted, "digest").select("text_id", _window_udf(window)("text", *stretches).alias("w"))
    hashed = hashed.select("text_id", F.inline(F.arrays_zip("w.name", "w.at", "w.content")))
    windows = stored(hashed)
    twice = stored(windows.groupBy("name", "content").count().where("count > 1").select("name", "content"))
    fine = windows.join(twice, ["name", "content"]).select("text_id", F.col("at").alias("first"), (F.col("at") + window - 1).alias("last"))

    spans = coarse.union(fine).groupBy("text_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    copied = F.array(F.struct(F.lit(0).alias("first"), (F.col("words") - 1).cast("int").alias("last")))
    return texts.join(spans, "text_id", "left").select("digest", F.when(F.col("copies") > 1, copied).otherwise(F.col("spans")).alias("spans")).where("spans is not null")


def without_repeats(docs: DataFrame, window: int = 35, text_col: str = "text") -> DataFrame:
    """Take out every word inside a run of ``window`` words that also starts anywhere else.

    Words are parted by ASCII white space. All windows are judged on the given texts, so every copy
    of a passage goes, the first one included. Adds n_words, n_removed and kept_text, the words left
    with one space between them; columns of these names in the input are replaced. A null text
    counts as empty. Texts shorter than the window keep all their words.
    """
    made = ("n_words", "n_removed", "kept_text")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in made])
    digest, spans, cut = free_names(docs, "digest", "spans", "cut")
    found = repeated_spans(docs, window, text_col).toDF(digest, spans)
    marked = docs.withColumn(digest, _digest(whole_text(text_col))).join(found, digest, "left")
    done = marked.withColumn(cut, _cut_udf()(whole_text(text_col), F.col(f"{spans}.first"), F.col(f"{spans}.last")))
    return done.select(*docs.columns, *[F.col(f"{cut}.{part}").alias(name) for part, name in zip(("words", "removed", "kept"), made)])
