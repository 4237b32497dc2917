"""Encode texts with a SentencePiece merge model by backtracking over longest matches.

A merge model joins adjacent pieces, best score first, until no join is left. The same result is
found without a queue of merges: take the longest piece that matches at each position and check
that it could stand beside the piece before it, which holds if merging the two pieces' joint text
gives exactly these two. If none fits, step back, note in a bitfield that this position leads
nowhere, and try the next shorter piece. Texts are taken apart before word boundaries, which no
piece of the model crosses, and the ids of words are remembered, so that each worker encodes a
common word once.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.common import whole_text

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Words whose ids a worker keeps; the memory is emptied when it is full.
REMEMBERED = 400_000
#: Longer words are rare, and keeping their ids isn't worth the memory.
LONGEST_REMEMBERED = 64


class PieceEncoder:
    """Encodes as the sentencepiece library does, for merge models with byte fallback and no normalisation."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model, size = self.library, self.library.get_piece_size()
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        self.ids = {model.id_to_piece(i): i for i in range(size) if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if self.bytes[0] == model.unk_id() or model.normalize(" ﬁ  x ") != f"{SPACE * 2}ﬁ{SPACE * 2}x{SPACE}":
            raise ValueError("the model must have byte fallback and leave texts as they are")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that cross word boundaries")
        self.pieces = ahocorasick.Automaton()
        #: For each piece the longest shorter one that it starts with, which is what backtracking tries next.
        self.shorter: dict[str, str | None] = {}
        for piece in self.ids:
            if len(piece) == 1 or self.merged(piece) == [piece]:  # others never result from merges
                self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        for piece in self.pieces:
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.pieces), None)
        self.compatible = lru_cache(maxsize=1_000_000)(lambda a, b: self.merged(a + b) == [a, b])
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Merge a short text by the definition: always the best-scored pair, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == float("-inf"):
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _longest(self, text: str) -> list[str | None]:
        """The longest piece that starts at each position; None where the character is unknown."""
        found: list[str | None] = [None] * len(text)
        for end, piece in self.pieces.iter(text):
            # Ends come in ascending order, so a later match from the same start is longer.
            found[end - len(piece) + 1] = piece
        return found

    def _known(self, text: str, longest: list[str | None]) -> list[int]:
        """Ids of a text that has only known characters."""
        if longest[0] == text:
            return [self.ids[text]]
        taken: list[str] = []
        failed = bytearray(len(text) // 8 + 1)  # a bit for each position
        at, piece = 0, longest[0]
        while at < len(text):
            while piece is not None:
                after = at + len(piece)
                if not failed[after >> 3] >> (after & 7) & 1 and (not taken or self.compatible(taken[-1], piece)):
                    break
                piece = self.shorter[piece]
            if piece is not None:
                taken.append(piece)
                at += len(piece)
                piece = longest[at] if at < len(text) else None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = taken.pop()
                at -= len(last)
                piece = self.shorter[last]
        return [self.ids[p] for p in taken]

    def word(self, word: str) -> bytes:
        """Ids of a text between two word boundaries, as little-endian 32-bit integers."""
        longest = self._longest(word)
        ids: list[int] = []
        start = 0
        for i in [i for i, piece in enumerate(longest) if piece is None] + [len(word)]:
            if start < i:
                # A piece holds no unknown character, so matches before it end before it.
                ids += self._known(word[start:i], longest[start:i])
            if i < len(word):
                ids += [self.bytes[b] for b in word[i].encode()]
            start = i + 1
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end ids."""
        parts = [struct.pack("<I", self.library.bos_id())]
        if text:
            words, known = self.words, self.words.get
            for word in WORDS.findall(SPACE + text.replace(" ", SPACE)):
                ids = known(word)
                if ids is None:
                    ids = self.word(word)
                    if len(words) >= REMEMBERED:
                        words.clear()
                    if len(word) <= LONGEST_REMEMBERED:
                        words[word] = ids
                parts.append(ids)
        parts.append(struct.pack("<I", self.library.eos_id()))
        return b"".join(parts)


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def with_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add each text's piece ids and the text that they decode to.

    piece_ids: ids with begin and end ids, as little-endian unsigned 32-bit integers in a binary;
    decoded: the library's decoding of them. A null text counts as empty and gives the begin and
    end ids alone. Columns of these names in the input are replaced. ``model_file`` must lie at
    the same path on every machine.
    """

    @F.pandas_udf("piece_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model_file)
        for texts in batches:
            ids = [encoder.encode(text) for text in texts]
            decoded = [encoder.library.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pd.DataFrame({"piece_ids": ids, "decoded": decoded})

    docs = docs.drop("piece_ids", "decoded")
    return docs.withColumn("piece_ids", encode(whole_text(text_col))).select(*docs.columns, "piece_ids.*")
