"""Fingerprint documents by consistent weighted sampling of their words.

A fingerprint has a fixed number of samples. Each is drawn among the document's words with a
probability in proportion to their counts, and in such a way that two documents draw the same
sample as often as their generalised Jaccard similarity: the sum of the smaller counts over the
sum of the larger ones. For each word and sample, two gamma variates and a uniform one follow
from hashes of the word. The first variate and the uniform one round the count down to a level on
a logarithmic grid that is the word's own; the level and the second variate give a waiting time,
and the word with the shortest wins. Its hash together with the level is the sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import SPACES, free_names, whole_text

SAMPLES = 32
#: Variates take so many values, equally likely each.
CELLS = 1024


def _gamma_quantile(share: float) -> float:
    """The number that a gamma variate of shape 2 stays below with the given probability."""
    low, high = 0.0, 64.0
    for _ in range(60):
        middle = (low + high) / 2
        if 1 - (1 + middle) * math.exp(-middle) < share:
            low = middle
        else:
            high = middle
    return low


def _table(value: Callable[[float], float]) -> Column:
    """Values at evenly spread probabilities, as one constant that the planner folds."""
    return F.split(F.lit(",".join(f"{value((i + 0.5) / CELLS):.7f}" for i in range(CELLS))), ",").cast("array<double>")


def _part(bits: Column, shift: int) -> Column:
    """Ten bits of a hash, which pick one of CELLS."""
    return F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(CELLS - 1)).cast("int")


def draws(word: Column, count: Column) -> list[Column]:
    """Waiting time and identity of a word in every sample, packed so that the least number wins.

    The upper 31 bits hold the logarithm of the waiting time, the lower 32 the hash of word and
    level. ``word`` is a hash. Variates are looked up by parts of a hash, since logarithms would
    take most of the time.
    """
    waits, patience = _table(lambda share: -math.log(share)), _table(lambda share: math.log(_gamma_quantile(share)))
    found = []
    for sample in range(SAMPLES):
        bits = F.xxhash64(word, F.lit(sample))
        # A gamma variate of shape 2 is the sum of two exponential ones.
        step = F.get(waits, _part(bits, 0)) + F.get(waits, _part(bits, 10))
        offset = (_part(bits, 30) + 0.5) / F.lit(float(CELLS))
        level = F.floor(F.log(count) / step + offset)
        # The logarithm lies within -64 and 64 for counts up to 10^9.
        waiting = F.get(patience, _part(bits, 20)) - step * (level - offset + 1) + 64
        packed = F.shiftleft((waiting * F.lit(2.0**24)).cast("long"), 32)
        found.append(packed.bitwiseOR(F.xxhash64(bits, level).bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"draw_{sample}"))
    return found


def samples(counts: DataFrame, by: list[str], word: str, *counted: str) -> DataFrame:
    """Fingerprints of the texts whose words are counted, as arrays of 32-bit numbers.

    ``counts`` has one row for each word of a text, which the columns ``by`` name; each further
    column is the word's count in one version of the text and gives a column of the same name.
    Where versions have equal counts, the draws are shared.
    """
    least = [F.min(f"draw_{i}").alias(f"draw_{i}") for i in range(SAMPLES)]

    def alike(i: int) -> Column:
        """A bit for each version with the count of version i; 0 if an earlier version has it or there is none."""
        bits = sum((F.when(F.col(c) == F.col(counted[i]), 1 << j).otherwise(0) for j, c in enumerate(counted)), F.lit(0))
        taken = [F.col(c) == F.col(counted[i]) for c in counted[:i]]
        return F.when(reduce(Column.__or__, taken, F.col(counted[i]) <= 0), 0).otherwise(bits)

    each = F.inline(F.array(*(F.struct(F.col(c).alias("count"), alike(i).alias("versions")) for i, c in enumerate(counted))))
    rows = counts.select(*by, word, each).where(F.col("versions") > 0)
    # The lambda keeps this long projection out of whole-stage code, which would put it all into one
    # method, too long for the JVM to compile.
    versions = F.get(F.transform(F.array("versions"), lambda v: v), F.lit(0)).alias("versions")
    drawn = rows.select(*by, versions, *draws(F.col(word), F.col("count"))).groupBy(*by, "versions").agg(*least)

    # From here on there are a few rows for each text.
    single = F.array_compact(F.array(*(F.when(F.col("versions").bitwiseAND(F.lit(1 << i)) > 0, i) for i in range(len(counted)))))
    by_version = drawn.withColumn("version", F.explode(single)).groupBy(*by, "version").agg(*least)
    chosen = F.array(*(F.col(f"draw_{i}").bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(SAMPLES)))
    found = by_version.select(*by, "version", chosen.alias("samples"))
    return found.groupBy(*by).agg(*(F.max(F.when(F.col("version") == i, F.col("samples"))).alias(c) for i, c in enumerate(counted)))


def word_counts(texts: DataFrame, by: list[str], **versions: list[str]) -> DataFrame:
    """Count each text's words: the columns ``by``, word as a hash, and a count for each version.

    A version is named by its column in the result and given as the parts that make it up; a part
    that several share is taken apart once. A version without words counts as one empty word.
    """
    def words(owners: int, of: Column) -> Column:
        return F.struct(F.lit(owners).alias("owners"), of.alias("words"))

    # Each part has a bit for every version that it belongs to.
    owners = {part: sum(1 << i for i, version in enumerate(versions.values()) if part in version) for version in versions.values() for part in version}
    trimmed = {part: F.btrim(part, F.lit(" \t\n\x0b\f\r")) for part in owners}
    given = [F.when(F.length(trimmed[part]) > 0, words(bits, F.split(trimmed[part], SPACES))) for part, bits in owners.items()]
    empty = [
        F.when(F.greatest(*(F.length(trimmed[part]) for part in version), F.lit(0)) == 0, words(1 << i, F.array(F.lit(""))))
        for i, version in enumerate(versions.values())
    ]
    taken = texts.select(*by, F.inline(F.array_compact(F.array(*given, *empty))))
    each = taken.select(*by, "owners", F.explode("words").alias("word")).select(*by, "owners", F.xxhash64("word").alias("word"))
    return each.groupBy(*by, "word").agg(*(F.sum(F.shiftright("owners", i).bitwiseAND(F.lit(1))).alias(v) for i, v in enumerate(versions)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples, which estimates the generalised Jaccard similarity."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(float(SAMPLES))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 8 hexadecimal digits for each sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each whole text's fingerprint. Null texts count as empty; texts without words are alike."""
    text, digest = whole_text(text_col), free_names(docs, "digest")[0]
    # Copies are counted once, and equal texts have equal fingerprints by construction.
    texts = docs.select(F.sha2(text, 256).alias("digest"), text.alias("own")).dropDuplicates(["digest"])
    found = samples(word_counts(texts, ["digest"], found=["own"]), ["digest"], "word", "found").select(F.col("digest").alias(digest), F.col("found").alias(name))
    return docs.drop(name).withColumn(digest, F.sha2(text, 256)).join(found, digest).drop(digest)
