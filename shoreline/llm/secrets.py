"""Find secrets in texts: known forms by pattern, others by their randomness.

Keys and tokens are drawn at random, words are not. For each long unbroken run of key characters
the encoding is inferred (hex, base32, base36, base58, base62 or base64), and three tests ask whether the run could be
uniform draws from its alphabet: chi-squared on the character counts, runs above and below the
middle of the alphabet, and serial correlation of neighbours. Short runs pass such tests by
chance, so passing isn't enough: the run must also mix letter cases and digits more often than
ordinary text of its length would, and the more rare letters it has, the less ordinary it is. Those chances are held against a false-discovery limit over
all runs of the text, in which longer runs weigh more.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import whole_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Shorter values of an assignment are words such as "none".
SHORTEST_VALUE = 6

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: The first that has all characters of a run applies, so each comes before those that contain it.
ENCODINGS = (
    (re.compile(r"[0-9a-f]+"), "0123456789abcdef"),
    (re.compile(r"[0-9A-F]+"), "0123456789ABCDEF"),
    (re.compile(r"[A-Z2-7]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (re.compile(r"[0-9a-z]+"), "0123456789abcdefghijklmnopqrstuvwxyz"),
    (re.compile(r"[0-9A-Z]+"), "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (re.compile(r"[1-9A-HJ-NP-Za-km-z]+"), "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"),
    (re.compile(r"[0-9A-Za-z]+"), "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    (re.compile(r"[A-Za-z0-9+/]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (re.compile(r"[A-Za-z0-9_-]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
#: A random run fails one of the three tests with this probability at most.
LEVEL = 0.001
#: Share of neighbours in ordinary text that change between lower case, upper case, digit and sign.
ORDINARY_CHANGES = 0.15
#: Letters a to z in a thousand of ordinary text, roughly as in English, French, German and Spanish.
LETTERS = (85, 14, 31, 42, 145, 14, 17, 27, 73, 4, 6, 45, 26, 76, 60, 24, 6, 67, 71, 75, 42, 12, 11, 3, 11, 6)
_SURPRISE = {c: math.log(sum(LETTERS) / n) for k, n in enumerate(LETTERS) for c in (chr(97 + k), chr(65 + k))}
#: Of the runs reported in a text, this share may be ordinary text.
FALSE_SHARE = 0.001


class Span(NamedTuple):
    """A secret's place in code points; the end is exclusive."""

    start: int
    order: int
    end: int


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: str) -> float:
    """Smallest probability, over the three tests, with which uniform draws would look less random."""
    alphabet = next((letters for pattern, letters in ENCODINGS if pattern.fullmatch(run)), None)
    if alphabet is None:
        return 0.0
    size, n = len(alphabet), len(run)
    codes = np.fromiter(map(alphabet.index, run), float, n)
    counts = np.bincount(codes.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    free = size - 1
    # Wilson and Hilferty: the cube root of a chi-squared value is nearly normal.
    uniform = math.erfc(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)) / math.sqrt(2)) / 2
    above = codes >= size / 2
    changes = int((above[1:] != above[:-1]).sum())
    runs = _two_sided((changes - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    centred = codes - (size - 1) / 2
    correlation = float((centred[1:] * centred[:-1]).sum()) / ((size**2 - 1) / 12 * math.sqrt(n - 1))
    return min(uniform, runs, _two_sided(correlation))


def _kind_of_character(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def ordinary(run: str) -> float:
    """Chance that ordinary text of this length looks as much like a key.

    The chance that it changes its kind of character at least as often is divided by how much
    likelier the run's letters are as even draws than as those of ordinary text. Dividing a chance
    by an independent likelihood ratio leaves a valid chance.
    """
    kinds = [_kind_of_character(c) for c in run]
    pairs, p = len(run) - 1, ORDINARY_CHANGES
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    if changes <= pairs * p:
        return 1.0
    # Chernoff's bound on the binomial tail, which holds at any length.
    q = changes / pairs
    exponent = q * math.log(q / p) + ((1 - q) * math.log((1 - q) / (1 - p)) if q < 1 else 0.0)
    letters = [c for c in run if c in _SURPRISE]
    # Even draws are from a to f or from a to z, each taken as likely.
    choices = 6 if all(c in "abcdefABCDEF" for c in letters) else 26
    evidence = sum(_SURPRISE[c] for c in letters) - len(letters) * math.log(choices) - math.log(2)
    return min(math.exp(-pairs * exponent - evidence), 1.0)


def random_runs(text: str) -> list[tuple[int, int]]:
    """Places of runs that look drawn at random, with false discoveries held down within the text."""
    found = [(m.start(), m.end()) for m in CANDIDATE.finditer(text)]
    if not found:
        return []
    mean = sum(b - a for a, b in found) / len(found)
    chances = sorted((ordinary(text[a:b]) * mean / (b - a), a, b) for a, b in found)
    accepted = max((i + 1 for i, (p, _, _) in enumerate(chances) if p <= FALSE_SHARE * (i + 1) / len(chances)), default=0)
    return [(a, b) for _, a, b in chances[:accepted] if randomness(text[a:b]) >= LEVEL]


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text in order. Random runs that overlap a known form aren't listed again."""
    spans = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    starts = [s.start for s in spans]
    # The farthest end of a span and all before it tells whether any of them reaches into a run.
    ends = [0, *accumulate((s.end for s in spans), max)]
    new = [Span(a, 3, b) for a, b in random_runs(text) if ends[bisect_left(starts, b)] <= a]
    return sorted(spans + new)


def with_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """Add an array of the secrets in each whole text: kind, start, end.

    Places count code points; the end is exclusive. Null and empty texts have none. An input column
    of the new one's name is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": KINDS[s.order], "start": s.start, "end": s.end} for s in find_secrets(t)] for t in texts])

    return docs.withColumn(name, scan(whole_text(text_col)))
