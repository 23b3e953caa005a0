"""Number of tokens of a text under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic
programming carries the best score and its number of pieces to each place. Words
are split before each blank, as tokenizers with a word-start mark do, so no
piece crosses words and each distinct word is counted once per worker.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
#: How far an unknown character scores below the lowest piece.
UNKNOWN_PENALTY = 10.0
REMEMBERED = 500_000
WORD = re.compile(f"{MARK}?[^{MARK}]+|{MARK}")


def read_vocabulary(spark: SparkSession, path: str | None = None) -> bytes:
    """Content of a sentencepiece model file; defaults to the 32k pieces in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


class Unigrams:
    """Pieces with their scores.

    The best segmentation has the highest sum of scores. Of equal ones the first
    found counts, going from left to right: at each place the longest last piece
    wins. A character that no piece covers costs the lowest score minus a
    penalty; it counts as its UTF-8 bytes if the vocabulary has byte pieces, else
    neighbouring ones count as one token.
    """

    def __init__(self, pieces: list[tuple[str, float]], bytes_known: bool):
        self.known = ahocorasick.Automaton()
        for piece, score in pieces:
            self.known.add_word(piece, (len(piece), score))
        self.known.make_automaton()
        self.singles = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.bytes_known = bytes_known
        self.counts: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Number of pieces of a word's best segmentation."""
        best, count = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        if not self.singles.issuperset(word):
            return self.count_with_unknown(word, best, count)
        for end, (size, score) in self.known.iter(word):  # by place, the longest piece first
            total = best[end + 1 - size] + score
            if total > best[end + 1]:
                best[end + 1], count[end + 1] = total, count[end + 1 - size] + 1
        return count[-1]

    def count_with_unknown(self, word: str, best: list[float], count: list[int]) -> int:
        """The same for words with characters that are no piece; ``run`` marks places behind an unknown one."""
        run, pieces = [False] * (len(word) + 1), [[] for _ in word]
        for end, piece in self.known.iter(word):
            pieces[end].append(piece)
        for end, char in enumerate(word, 1):
            for size, score in pieces[end - 1]:
                total = best[end - size] + score
                if total > best[end]:
                    best[end], count[end] = total, count[end - size] + 1
            if char not in self.singles and best[end - 1] + self.unknown > best[end]:
                best[end], run[end] = best[end - 1] + self.unknown, True
                count[end] = count[end - 1] + (len(char.encode()) if self.bytes_known else not run[end - 1])
        return count[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = Counter(WORD.findall(MARK + text.replace(" ", MARK)))
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        total = 0
        for word, times in words.items():
            number = self.counts.get(word)
            if number is None:
                number = self.counts[word] = self.count_word(word)
            total += number * times
        return total


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Unigrams:
    """One vocabulary per worker and model file."""
    from sentencepiece import sentencepiece_model_pb2

    read = sentencepiece_model_pb2.ModelProto.FromString(model)
    # types: 1 ordinary, 4 user-defined, 6 byte; control pieces never match text
    pieces = [(p.piece, p.score) for p in read.pieces if p.type in (1, 4)]
    return Unigrams(pieces, any(p.type == 6 for p in read.pieces))


def token_count(text: Column | str, model: bytes) -> Column:
    """Number of tokens of a text; 0 for a null or empty one."""
    @F.arrow_udf("bigint")
    def count(column: pa.Array) -> pa.Array:
        known = vocabulary(model)
        return pa.array([known.count(one) for one in column.fill_null("").to_pylist()], pa.int64())
    return count(text)
