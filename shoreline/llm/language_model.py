"""Score texts with a hashed maximum-entropy language model trained on the corpus.

The next word is predicted in two steps. A softmax over word classes sees features of the two
words before: the last one's class, the one before it with the last skipped, and both together.
A second softmax picks the word within its class; its only feature is the word itself, for which
the best weights are the smoothed counts. Classes are hashes of word endings, so that any worker
knows the class of any word.

Training gathers two kinds of counts from all training texts: words, and classes after pairs of
classes. The second kind has at most CLASSES^3 cells whatever the corpus, and is all that the
softmax needs: its weights are fitted by gradient steps that Spark's tasks compute on their share
of the contexts. Pairs of classes are hashed to a fixed number of features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import free_names, stored, whole_text

CLASSES = 128
PAIR_FEATURES = 2048
#: Characters of a word's end that make its class.
ENDING = 3
#: Closes every text. No word equals it, since words hold no white space.
END = b"\n"
SEED = 7
#: Counts of so many frequent words are sent to every task; those of other words are joined.
FREQUENT = 2**17
#: Training steps, and the pull of the weights towards zero. Four features apply at a time, so each
#: makes a quarter of the step that would be best for it alone.
STEPS, DAMPING, PULL = 12, 0.25, 5.0
GRADIENT_TASKS = 2
#: Texts are taken apart in portions of about this many bytes.
PORTION = 2 << 20
#: Words that a worker remembers, about 50 MB.
REMEMBERED = 150_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def tokens(text: str) -> list[bytes]:
    """The text's words, A-Z lower-cased, and one end. ``bytes.split`` parts at ASCII white space."""
    return [*text.encode().translate(_LOWER).split(), END]


def word_key(word: bytes) -> int:
    """Stands for a word in counts, as a signed 64-bit number."""
    key = xxhash.xxh3_64_intdigest(word, SEED)
    return key - (1 << 64) if key >> 63 else key


def word_class(word: bytes) -> int:
    """Class 0 is the end of a text; words take the others by their endings."""
    return 0 if word == END else 1 + xxhash.xxh3_64_intdigest(word.decode()[-ENDING:].encode(), SEED) % (CLASSES - 1)


class _Lexicon(dict):
    """Numbers words in the order in which they are met, and keeps their keys and classes."""

    def __init__(self) -> None:
        super().__init__()
        self.keys_, self.classes = [], []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.keys_)
        self.keys_.append(word_key(word))
        self.classes.append(word_class(word))
        return number


def _numbered(texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For portions of texts: number of tokens in each text; key, class and context of each token.

    A token's context is the classes of the two tokens before it; before a text lie ends.
    """
    lexicon, keys, classes = _Lexicon(), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def portion(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        nonlocal lexicon, keys, classes
        if len(lexicon) > REMEMBERED:
            lexicon, keys, classes = _Lexicon(), keys[:0], classes[:0]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        number = np.fromiter((n for text in words for n in map(lexicon.__getitem__, text)), np.int64, int(sizes.sum()))
        keys = np.concatenate([keys, np.array(lexicon.keys_[len(keys) :], np.int64)])
        classes = np.concatenate([classes, np.array(lexicon.classes[len(classes) :], np.int64)])
        own = classes[number]
        last = np.r_[0, own[:-1]]  # the token before a text's first is the end of another, class 0
        before = np.r_[0, last[:-1]]
        before[np.cumsum(sizes)[:-1]] = 0
        return sizes, keys[number], own, before * CLASSES + last

    held, size = [], 0
    for text in texts:
        held.append(tokens(text))
        size += len(text)
        if size > PORTION:
            yield portion(held)
            held, size = [], 0
    if held:
        yield portion(held)


def _features(contexts: np.ndarray) -> np.ndarray:
    """Rows of the weights that apply in each context: last class, the one before it, both, and always."""
    before, last = np.divmod(contexts, CLASSES)
    both = (contexts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(PAIR_FEATURES)
    return np.stack([last, CLASSES + before, 2 * CLASSES + both.astype(np.int64), np.full(len(contexts), 2 * CLASSES + PAIR_FEATURES)])


def _log_classes(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural log probabilities of all classes in each context."""
    scores = weights[_features(contexts)].sum(axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _count(train: DataFrame, text_col: str) -> DataFrame:
    """Counts over the training texts: (part, key, n).

    Part -1 has the cells context * CLASSES + class, other parts the keys of a class's words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, keys, classes, contexts in _numbered(batch["text"]):
                word, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield pd.DataFrame({"part": classes[first], "key": word, "n": n})
                cell, n = np.unique(contexts * CLASSES + classes, return_counts=True)
                yield pd.DataFrame({"part": -1, "key": cell, "n": n})

    counted = train.select(whole_text(text_col).alias("text")).mapInPandas(count, "part int, key long, n long")
    return stored(counted.groupBy("part", "key").agg(F.sum("n").alias("n")))


def _fit_classes(cells: DataFrame, class_tokens: np.ndarray) -> np.ndarray:
    """Fit the softmax over classes. Each step is a pass over the counted contexts, of which there are CLASSES^2 at most."""
    seen = F.struct((F.col("key") % CLASSES).alias("class"), F.col("n"))
    contexts = stored(
        cells.groupBy(F.floor(F.col("key") / CLASSES).alias("context"))
        .agg(F.sort_array(F.collect_list(seen)).alias("seen"))
        .select("context", F.col("seen.class").alias("classes"), F.col("seen.n").alias("counts"))
    )
    # Few tasks are enough for a table of this size, and each sends arrays as large as the weights.
    contexts = contexts.coalesce(GRADIENT_TASKS)
    weights = np.zeros((2 * CLASSES + PAIR_FEATURES + 1, CLASSES))
    weights[-1] = np.log((class_tokens + 1) / (class_tokens + 1).sum())
    for _ in range(STEPS):
        steps = contexts.mapInPandas(_gradient(weights), "slope binary, curve binary").collect()
        slope, curve = (sum((np.frombuffer(row[i], np.float32).reshape(weights.shape) for row in steps), np.zeros(weights.shape)) for i in (0, 1))
        weights = weights + DAMPING * np.clip((slope - PULL * weights) / (curve + PULL), -4, 4)
    return weights.astype(np.float32)


def _gradient(weights: np.ndarray):
    """A task's share of the log likelihood's first and second derivatives by each weight."""

    def gradient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slope, curve = np.zeros(weights.shape), np.zeros(weights.shape)
        for batch in batches:
            contexts = batch["context"].to_numpy(np.int64)
            counts = np.zeros((len(batch), CLASSES))
            for row, classes, n in zip(counts, batch["classes"], batch["counts"]):
                row[classes] = n
            total, p = counts.sum(axis=1, keepdims=True), np.exp(_log_classes(weights, contexts))
            for feature in _features(contexts):
                np.add.at(slope, feature, counts - total * p)
                np.add.at(curve, feature, total * p * (1 - p))
        yield pd.DataFrame({"slope": [slope.astype(np.float32).tobytes()], "curve": [curve.astype(np.float32).tobytes()]})

    return gradient


@dataclass(frozen=True)
class LanguageModel:
    """All words' counts as a table; the other parts are small enough to send to every task."""

    words: DataFrame  # key, n
    frequent_keys: np.ndarray  # ascending
    frequent_counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    weights: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def vocabulary(self) -> int:
        return int(self.class_words.sum())


def _most_frequent(words: DataFrame) -> DataFrame:
    """The words of the highest counts, at most FREQUENT of them.

    A histogram of counts on a logarithmic scale, a few hundred rows, tells how high to start.
    """
    step = F.floor(F.log2("n") * 8)
    total, lowest = 0, None
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > FREQUENT:
            break
        lowest = row["step"]
    return words.where(step >= lowest if lowest is not None else F.lit(False)).select("key", "n")


def fit(train: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from all given texts. Null texts count as empty, which still have an end."""
    counts = _count(train, text_col)
    words = counts.where("part >= 0")
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in words.groupBy("part").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        class_tokens[row["part"]], class_words[row["part"]] = row["n"], row["words"]
    top = _most_frequent(words).toPandas().sort_values("key")
    weights = _fit_classes(counts.where("part = -1"), class_tokens)
    keys, n = top["key"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    return LanguageModel(words.select("key", "n"), keys, n, class_tokens, class_words, weights)


def _scorer(model: LanguageModel):
    frequent_keys, frequent_counts = np.r_[model.frequent_keys, np.iinfo(np.int64).max], np.r_[model.frequent_counts, 0]
    in_class = np.log10(model.class_tokens + model.class_words + 1)
    weights = model.weights

    @F.pandas_udf("tokens long, known long, log_counts double, log_classes double, rare array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # After this, the class model is a table: a row for each context, a column for each class.
        log_classes = (_log_classes(weights, np.arange(CLASSES**2)) / np.log(10) - in_class).astype(np.float32)
        for texts in batches:
            parts = []
            for sizes, keys, classes, contexts in _numbered(texts):
                starts = np.r_[0, np.cumsum(sizes)[:-1]]
                at = np.searchsorted(frequent_keys, keys)
                counts = np.where(frequent_keys[at] == keys, frequent_counts[at], 0)
                rare = counts == 0
                ends = np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64))
                parts.append(
                    pd.DataFrame(
                        {
                            "tokens": sizes,
                            "known": np.add.reduceat(~rare, starts, dtype=np.int64),
                            "log_counts": np.add.reduceat(np.log10(counts + 1.0), starts),
                            "log_classes": np.add.reduceat(log_classes[contexts, classes], starts, dtype=np.float64),
                            "rare": np.split(keys[rare], ends[:-1]),
                        }
                    )
                )
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["tokens", "known", "log_counts", "log_classes", "rare"])

    return score


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Score every whole text. Returns the other columns of the input; the text is left out.

    n_tokens: words and the end; n_known: those that the training texts have; base_score: log10
    probability by single words with one added to each count, unknown words together counting as
    one more; score: log10 probability by the model. A null text counts as empty. Columns of these
    names in the input are replaced.
    """
    made = ("n_tokens", "n_known", "base_score", "score")
    kept = [c for c in docs.columns if c.lower() not in (*made, text_col.lower())]
    row, parts, key, more = free_names(docs, "row", "parts", "key", "more")
    scored = docs.select(*kept, F.monotonically_increasing_id().alias(row), _scorer(model)(whole_text(text_col)).alias(parts))
    # Stored, so that the row numbers stay the same when both sides of the join read them.
    scored = stored(scored)
    words = model.words.select(F.col("key").alias(key), F.col("n").alias("n"))
    found = (
        scored.select(row, F.explode(f"{parts}.rare").alias(key))
        .join(words, key)
        .groupBy(row)
        .agg(F.struct(F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 1.0)).alias("log_counts")).alias(more))
    )
    part, rest = F.col(parts), F.col(more)
    log_counts = part["log_counts"] + F.coalesce(rest["log_counts"], F.lit(0.0))
    all_words = F.log10(F.lit(float(model.train_tokens + model.vocabulary + 1)))
    return scored.join(found, row, "left").select(
        *kept,
        part["tokens"].alias("n_tokens"),
        (part["known"] + F.coalesce(rest["known"], F.lit(0))).alias("n_known"),
        (log_counts - part["tokens"] * all_words).alias("base_score"),
        (log_counts + part["log_classes"]).alias("score"),
    )
