"""Quality classifier that compares how well dictionaries of good and bad text compress a document.

A zstandard dictionary holds the passages that recur in its training texts. A document that the
dictionary of good text shortens more than that of bad text is likely good. The difference of the
two compressed sizes, divided by the size without a dictionary, goes through a logistic curve
fitted to labels. The curve also sees how much the document shrinks by itself, because endless
repetition compresses well with any dictionary.

Texts are compressed in passages as long as those the dictionaries are trained on, and the sizes
summed. In one piece, a long text would soon be matched with itself instead of the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import stored, whole_text

LEVEL = 3
#: Bytes in a passage. Short ones keep a few long documents from filling a dictionary, and let the
#: dictionary count as much at the end of a long text as at its start.
PASSAGE = 1000


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-_features(texts, self.good, self.bad) @ np.array(self.weights)))


def _passages(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + PASSAGE] for i in range(0, len(data), PASSAGE)]


def _dictionary(texts: Sequence[str], size: int) -> bytes:
    passages = [p for t in texts for p in _passages(t)]
    try:
        return zstandard.train_dictionary(size, passages).as_bytes()
    except zstandard.ZstdError:  # too few passages to train on; their plain content serves as well
        return b"".join(passages)[:size]


def _features(texts: Sequence[str], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: 1, the normalised difference of compressed sizes, the log of how much it shrinks by itself."""
    plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    with_good, with_bad = (
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
        if d
        else plain
        for d in (good, bad)
    )
    rows = []
    for text in texts:
        passages = _passages(text) or [b""]
        alone, good_size, bad_size = (sum(len(c.compress(p)) for p in passages) for c in (plain, with_good, with_bad))
        rows.append((1.0, (bad_size - good_size) / alone, np.log(alone / max(sum(map(len, passages)), 1))))
    return np.array(rows, float).reshape(-1, 3)


def _logistic(features: np.ndarray, good: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, slightly drawn towards zero."""
    scale = np.r_[1.0, features[:, 1:].std(0) + 1e-9]
    x, w = features / scale, np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (weight * (good - p)) - 0.01 * w)
    return w / scale


def train(good: Sequence[str], bad: Sequence[str], share_good: float, dictionary_size: int = 65536) -> QualityModel:
    """Build the dictionaries and calibrate their difference.

    Texts that a dictionary was built from compress better than new ones. The curve is therefore
    fitted to halves of the texts, each scored with dictionaries of the other half.
    ``share_good`` is the share of good documents that scores should assume.
    """
    if not good or not bad:
        return QualityModel(b"", b"", (30.0 if good else -30.0 if bad else 0.0, 0.0, 0.0))
    x, y = [], []
    for here, there in ((slice(0, None, 2), slice(1, None, 2)), (slice(1, None, 2), slice(0, None, 2))):
        dictionaries = _dictionary(good[there], dictionary_size), _dictionary(bad[there], dictionary_size)
        for texts, label in ((good[here], 1.0), (bad[here], 0.0)):
            x.append(_features(texts, *dictionaries))
            y += [label] * len(texts)
    labels = np.array(y)
    weight = np.where(labels == 1, share_good / len(good), (1 - share_good) / len(bad)) * len(labels)
    weights = _logistic(np.concatenate(x), labels, weight)
    return QualityModel(_dictionary(good, dictionary_size), _dictionary(bad, dictionary_size), tuple(weights.tolist()))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2000,
    longest: int = 25_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Learn from a sample of labelled documents: at most ``rows_per_class`` for each label.

    The sample is the rows with the lowest hashes of their ids, and doesn't depend on how the
    tables are stored. Documents of over ``longest`` characters are not learned from, which bounds
    what reaches the driver. Labels of documents that aren't given have no influence. Rows without
    an id or a label are ignored. If one label is missing, all documents get the other; without
    labels the score is 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    known = stored(known.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = (F.xxhash64("id"), "id")
    sample = [known.where(F.col("label") == k).orderBy(*order).limit(rows_per_class) for k in (0, 1)]
    picked = stored(sample[0].union(sample[1]))
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).where(F.length("text") <= longest)
    found = sorted((r["label"], r["id"], r["text"]) for r in texts.join(picked, "id").collect())
    good, bad = ([text for label, _, text in found if label == k] for k in (1, 0))
    return train(good, bad, counts.get(1, 0) / max(sum(counts.values()), 1))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is good. A null text counts as empty. An input column named ``score_col`` is replaced."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return docs.withColumn(score_col, score(whole_text(text_col)))
