"""Group the spelling variants of words by single edits, found with k-d trees over letter counts.

One replaced letter changes two letter counts by one, one added letter changes one. So words one
edit apart lie within distance 2, or 1 if their lengths differ, when distances between letter
counts are added up. A k-d tree splits the words of one length by one letter's count at a time;
a search skips every box that lies farther away. Letter order is then checked on the words left.

A small tree, built on the driver from a bounded sample of words, cuts each length into cells for
Spark's tasks. A word lives in one cell and searches all cells within reach, so the sample only
decides how even the cells are, never what is found.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import stored, whole_text

LETTER = "[A-Za-zÀ-ÿ]"
#: Letters a to z count by themselves, accented ones share these further counts. Sharing brings words
#: nearer, never farther.
SHARED = 6
#: Words in a box that isn't split again.
LEAF = 24
#: Words of one length that a task should hold, and words in the sample that shapes the cells.
CELL, SAMPLE = 20_000, 50_000
#: Different words that are counted before they are handed on.
HELD = 100_000
#: Pairs of words compared at once.
AT_ONCE = 1 << 16

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def noisy_words(text: str, key: str, least_letters: int, every: int = 97) -> Iterator[tuple[str, int]]:
    """The text's different words and their numbers, A-Z lower-cased, some with a letter left out.

    Where ``every`` divides the CRC-32 h of ``key:word``, the letter at h modulo the word's length is
    dropped. A word may come twice, once as written and once as left by a dropped letter.
    """
    start = zlib.crc32(f"{key}:".encode())
    # A run of too few letters doesn't gain any.
    runs = re.findall(f"{LETTER}{{{least_letters},}}", text.encode().translate(_LOWER).decode())
    for run, n in Counter(runs).items():
        h = zlib.crc32(run.encode(), start)
        if h % every:
            yield run, n
        elif len(run) > least_letters:
            at = h % len(run)
            yield run[:at] + run[at + 1 :], n


def word_counts(docs: DataFrame, least_letters: int = 5, least_uses: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of at least so many letters and uses over all whole texts: word, n. Null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, int] = {}
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for word, n in noisy_words(text, key, least_letters):
                    held[word] = held.get(word, 0) + n
                if len(held) > HELD:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held = {}
        yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    read = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"), whole_text(text_col).alias("text"))
    return read.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def _letters(words: Iterable[str], length: int) -> np.ndarray:
    """Words of one length as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter stands in each word, at most 255 times."""
    dimension = np.where(letters >= 0xC0, 26 + letters % SHARED, letters - 97).astype(np.int64)
    width = 26 + SHARED
    flat = np.bincount((dimension + width * np.arange(len(letters))[:, None]).ravel(), minlength=width * len(letters))
    return np.minimum(flat, 255).astype(np.int16).reshape(-1, width)


@dataclass
class Box:
    """A node of a k-d tree. Words with at most ``cut`` of the letter lie in ``low``, the others in ``high``."""

    number: int = 0
    letter: int = 0
    cut: int = 0
    low: Box | None = None
    high: Box | None = None
    members: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def build_tree(counts: np.ndarray, leaf: int) -> list[Box]:
    """Split the words until at most ``leaf`` are in a box, or all in it have the same letters. The first box holds all."""
    boxes = [Box(0, members=np.arange(len(counts)))]
    for box in boxes:  # grows while it is read
        if len(box.members) <= leaf:
            continue
        own = counts[box.members]
        # The letter for which the words fall most evenly into none and some, else the widest.
        some = np.abs(2 * (own > own.min(axis=0)).sum(axis=0) - len(own))
        some[own.min(axis=0) == own.max(axis=0)] = len(own) + 1
        letter = int(some.argmin())
        if some[letter] > len(own):
            continue
        column = own[:, letter]
        box.letter, box.cut = letter, int(min(np.median(column), column.max() - 1))
        below = column <= box.cut
        box.low, box.high = Box(len(boxes), members=box.members[below]), Box(len(boxes) + 1, members=box.members[~below])
        boxes += [box.low, box.high]
        box.members = box.members[:0]
    return boxes


def reached(root: Box, counts: np.ndarray, radius: int) -> Iterator[tuple[Box, np.ndarray]]:
    """Every undivided box with the words within ``radius`` of it. Boxes farther from all words are skipped."""
    # A box's distance grows only by the letter of its split: the bounds of the letters split so far go along.
    todo = [(root, np.arange(len(counts)), np.zeros(len(counts), np.int16), {})]
    while todo:
        box, rows, distance, bounds = todo.pop()
        if box.low is None:
            yield box, rows
            continue
        column = counts[rows, box.letter]
        low, high = bounds.get(box.letter, (0, 255))
        before = np.maximum(low - column, 0) + np.maximum(column - high, 0)
        for child, (a, b) in ((box.low, (low, box.cut)), (box.high, (box.cut + 1, high))):
            now = distance - before + np.maximum(a - column, 0) + np.maximum(column - b, 0)
            near = now <= radius
            if near.any():
                todo.append((child, rows[near], now[near], {**bounds, box.letter: (a, b)}))


def _packed(words: pd.Series, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of one length, read from the front and from the back: 64-bit numbers of eight letters each, a word's in a column."""
    letters = np.zeros((len(words), 8 * -(-size // 8)), np.uint8)
    letters[:, :size] = _letters(words, size)
    back = np.zeros_like(letters)
    back[:, :size] = letters[:, size - 1 :: -1] if size else 0
    return letters.view("<u8").T, back.view("<u8").T


def _replaced(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each left word differs from each right one of its length in one letter."""
    count = np.zeros((left.shape[1], right.shape[1]), np.int64)
    for a, b in zip(left, right):
        differ = a[:, None] ^ b[None, :]
        # The lowest bit of each byte becomes 1 if any bit of the byte is.
        for shift in (4, 2, 1):
            differ |= differ >> np.uint64(shift)
        differ &= np.uint64(0x0101010101010101)
        count += np.bitwise_count(differ)
    return count == 1


def _alike(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """How many letters each short word shares with each long one before the first difference."""
    count = np.zeros((short.shape[1], long.shape[1]), np.int64)
    for i, (a, b) in enumerate(zip(short, long)):
        if i and not (count == 8 * i).any():
            break
        differ = a[:, None] ^ b[None, :]
        same = np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3
        count += np.where(count == 8 * i, same, 0) if i else same
    return count


def one_edit(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], size: int, other: int) -> np.ndarray:
    """Whether one replaced, added or dropped letter turns each left word, of ``size`` letters, into each right one."""
    if size == other:
        return _replaced(left[0], right[0])
    if size > other:
        return one_edit(right, left, other, size).T
    # All letters of the short word lie before the first difference or after the last. Past its end
    # a short word has zeros, which no letter equals.
    return _alike(left[0], right[0]) + _alike(left[1], right[1]) >= size


def _near(words: pd.DataFrame, seekers: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """For each seeker (word, n): the number of near words among ``words``, all of one length, and the most used."""
    length = len(words["word"].iloc[0])
    # By falling use, then in code-point order: of several near words the first is the form.
    words = words.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    boxes = build_tree(_letter_counts(_letters(words["word"], length)), LEAF)
    packed = _packed(words["word"], length)
    for size, group in seekers.groupby(seekers["word"].str.len(), sort=False):
        own, counts = _packed(group["word"], size), _letter_counts(_letters(group["word"], size))
        found, best = np.zeros(len(group), np.int64), np.full(len(group), len(words))
        for box, rows in reached(boxes[0], counts, 2 if size == length else 1):
            inside = tuple(side[:, box.members] for side in packed)
            step = max(1, AT_ONCE // max(len(box.members), 1))
            for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                hit, which = np.nonzero(one_edit(tuple(side[:, some] for side in own), inside, size, length))
                np.add.at(found, some[hit], 1)
                np.minimum.at(best, some[hit], box.members[which])
        hit = np.flatnonzero(found)
        form = words.iloc[best[hit]]
        yield pd.DataFrame({"word": group["word"].to_numpy()[hit], "n_near": found[hit], "best": form["word"].to_numpy(), "best_n": form["n"].to_numpy()})


def _plan_cells(words: DataFrame, cell: int, sample: int) -> dict[int, list[Box]]:
    """For each length with more than ``cell`` words, a small tree whose boxes hold about that many."""
    lengths = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().where(F.col("count") > cell).collect()}
    total = sum(lengths.values())
    if not total:
        return {}
    # Picked by hash, about as many as asked for, so that no task sends more than its share.
    picked = F.pmod(F.xxhash64("word"), F.lit(1 << 40)) < int(min(sample / total, 1.0) * (1 << 40))
    shapes = words.where(F.length("word").isin(list(lengths)) & picked).select("word").toPandas()
    trees = {}
    for size, group in shapes.groupby(shapes["word"].str.len()):
        leaf = max(1, int(len(group) * cell / lengths[size]))
        trees[size] = build_tree(_letter_counts(_letters(group["word"], size)), leaf)
        for box in trees[size]:
            box.members = box.members[:0]
    return trees


def _deal(trees: dict[int, list[Box]]):
    """Send each word to its own cell, and as a seeker to all cells that may hold near words."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch["word"].str.len(), sort=False):
                counts = _letter_counts(_letters(group["word"], size))
                for other in (size - 1, size, size + 1):
                    root = trees[other][0] if other in trees else Box()
                    for box, rows in reached(root, counts, 2 if other == size else 1):
                        yield group.iloc[rows].assign(length=other, cell=box.number, seeks=True)
                for box, rows in reached(trees[size][0] if size in trees else Box(), counts, 0):
                    yield group.iloc[rows].assign(length=size, cell=box.number, seeks=False)

    return deal


def near_words(words: DataFrame, cell: int = CELL, sample: int = SAMPLE) -> DataFrame:
    """Words with others one edit away: word, n_near, best, best_n.

    ``words`` has word and n, without repeats, and should be a stored table. The best is the near
    word of highest n, of several the first in code-point order.
    """
    dealt = words.select("word", "n").mapInPandas(_deal(_plan_cells(words, cell, sample)), "word string, n long, length int, cell int, seeks boolean")

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        own, seekers = cell[~cell["seeks"]], cell[cell["seeks"]]
        found = list(_near(own, seekers)) if len(own) else []
        return pd.concat(found) if found else pd.DataFrame(columns=["word", "n_near", "best", "best_n"])

    found = dealt.groupBy("length", "cell").applyInPandas(search, "word string, n_near long, best string, best_n long")
    # Struct order: high n first, then the smaller word.
    first = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select(
        "word", "n_near", F.col("first.best").alias("best"), (-F.col("first.less")).alias("best_n")
    )


def spelling_variants(words: DataFrame, ratio: int = 2, cell: int = CELL, sample: int = SAMPLE) -> DataFrame:
    """Lead every word to its usual spelling: word, form, root, n, n_near, form_n.

    A word's form is the most used word that one inserted, deleted or replaced letter makes of it,
    if that one has at least ``ratio`` times its uses. The root is where the forms lead. A word
    without a form is its own root. An empty table gives an empty table.
    """
    words = stored(words)
    near = near_words(words, cell, sample)
    usual = F.col("best_n") >= ratio * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n"),
        )
    )
    # Uses grow along the forms, so these never return. Each turn doubles how far a word has come.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots)
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root").isEmpty():
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
