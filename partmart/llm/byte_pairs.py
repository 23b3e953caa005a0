"""Byte-level BPE: texts to token ids and back, as the rank file of a public tokenizer defines them.

The distinct pieces of a batch of texts are encoded together: pieces of similar
length are rows of one padded matrix, and in each round every row merges its
leftmost pair of lowest rank. Rows without a pair left drop out.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ANY = regex.compile(PATTERN)
#: The same for texts whose characters all lie below U+02B0, with the character classes written out.
LETTERS, DIGITS, BLANKS = "A-Za-zªµºÀ-ÖØ-öø-\u02af", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{BLANKS}{LETTERS}{DIGITS}]+"
                   f"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+")
BEYOND_LATIN = re.compile("[^\0-\u02af]")
#: Letters and digits (hexadecimal code points) younger than Unicode 16, which tokenizers take for symbols.
YOUNG = regex.compile("[" + "".join("-".join(chr(int(c, 16)) for c in part.split("-")) for part in """
    558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959
    10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8
    16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128
    1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed
    1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
    """.split()) + "]")
#: No pair: higher than any rank.
NONE = np.int32(2**31 - 1)
#: Longer pieces are merged one by one.
LONG_PIECE = 256
#: Encoded pieces that a worker remembers from batch to batch.
REMEMBERED = 300_000
#: Cells of a matrix.
CELLS = 1 << 20


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """Content of a rank file, one base-64 token and its rank per line.

    ``path`` defaults to the multilingual 50k vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def split(text: str) -> list[str]:
    """The pieces of a text in which bytes are merged."""
    if not BEYOND_LATIN.search(text):
        return LATIN.findall(text)
    if YOUNG.search(text):
        plain = YOUNG.sub("\u2022", text)
        return [text[m.start():m.end()] for m in ANY.finditer(plain)]
    return ANY.findall(text)


class BytePairs:
    """Vocabulary with a hash table from pairs of ids to the id of the merged token."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        #: Bytes of all tokens in a row, by id; token i begins at ``begin[i]`` and has ``size[i]`` bytes.
        self.size = np.zeros(max(table.values()) + 1, np.int64)
        self.size[list(table.values())] = list(map(len, table))
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(sorted(table, key=table.get)), np.uint8)
        self.bytes = np.array([table[bytes([b])] for b in range(256)], np.int32)
        pairs = {table[token[:k]] << 32 | table[token[k:]]: rank for token, rank in table.items()
                 for k in range(1, len(token)) if token[:k] in table and token[k:] in table}
        self.bits = max(8, (4 * len(pairs)).bit_length())
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int32)
        todo, rank = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slot = self._slot(todo)
        while len(todo):  # one of the pairs that want a free slot gets it, the others try the next one
            free = self.keys[slot] == -1
            self.keys[slot[free]], self.ranks[slot[free]] = todo[free], rank[free]
            left = self.keys[slot] != todo
            self.ranks[slot[~left]] = rank[~left]
            todo, rank, slot = todo[left], rank[left], (slot[left] + 1) % len(self.keys)
        self.known: dict[str, bytes] = {}

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return (pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the token that each pair merges to, or ``NONE``; padding is -1."""
        pair = left.astype(np.int64) << 32 | right
        slot = self._slot(pair)
        out = np.where(self.keys[slot] == pair, self.ranks[slot], NONE)
        miss = np.flatnonzero((self.keys[slot] != pair) & (self.keys[slot] != -1))
        while len(miss):
            slot[miss] = (slot[miss] + 1) % len(self.keys)
            key = self.keys[slot[miss]]
            hit = key == pair[miss]
            out[miss[hit]] = self.ranks[slot[miss[hit]]]
            miss = miss[~hit & (key != -1)]
        out[(left < 0) | (right < 0)] = NONE
        return out

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row of a matrix of ids, padded with -1 at the end, to its tokens."""
        done, rows = np.full_like(ids, -1), np.arange(len(ids))
        ranks = self.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            line = np.arange(len(rows))
            best = ranks[line, at] if ranks.shape[1] else np.full(len(rows), NONE)
            over = best == NONE
            if over.any():
                done[rows[over], :ids.shape[1]] = ids[over]
                rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
                line = np.arange(len(rows))
                if not len(rows):
                    break
            ids[line, at] = best
            # close the gap behind the merged token; every row gets one shorter
            column = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, column + (column > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, column[:-1] + (column[:-1] > at[:, None]), axis=1)
            for left in (at - 1, at):
                row = np.flatnonzero((left >= 0) & (left < ranks.shape[1]))
                ranks[row, left[row]] = self.rank(ids[row, left[row]], ids[row, left[row] + 1])
        return done

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece; all places of the lowest pair at once unless that makes a lower one."""
        ranks = self.rank(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == best)
            run = np.cumsum(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            while True:
                merged = ids.copy()
                merged[at] = best
                merged = np.delete(merged, at + 1)
                new = self.rank(merged[:-1], merged[1:])
                if len(at) == 1 or not len(new) or new.min() >= best:
                    break
                at = at[:1]
            ids, ranks = merged, new
        return ids

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces of text that are not known yet."""
        raw = [piece.encode() for piece in pieces]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        for k in np.flatnonzero(length > LONG_PIECE):
            self.known[pieces[k]] = self.merge_long(self.bytes[np.frombuffer(raw[k], np.uint8)]).astype("<u4").tobytes()
        low = 0
        for width in (2, 3, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, LONG_PIECE):
            some = np.flatnonzero((length > low) & (length <= width))
            for rows in np.array_split(some, len(some) * width // CELLS + 1) if len(some) else ():
                text = b"".join([raw[k].ljust(width, b"\0") for k in rows.tolist()])
                ids = self.bytes[np.frombuffer(text, np.uint8)].reshape(-1, width)
                ids[np.arange(width) >= length[rows][:, None]] = -1
                ids = self.merge_rows(ids)
                count, packed = 4 * (ids >= 0).sum(axis=1), ids.astype("<u4").tobytes()
                for k, n, at in zip(rows.tolist(), count.tolist(), range(0, len(packed), 4 * width), strict=True):
                    self.known[pieces[k]] = packed[at:at + n]
            low = width

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        while at < len(texts):
            pieces, size = [], 0
            while at + len(pieces) < len(texts) and size < 1 << 21:
                size += len(texts[at + len(pieces)])
                pieces.append(split(texts[at + len(pieces)]))
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.learn(list(set().union(*pieces) - self.known.keys()))
            out += [b"".join(map(self.known.__getitem__, one)) for one in pieces]
            at += len(pieces)
        return out

    def decode(self, ids: bytes) -> bytes:
        ids = np.frombuffer(ids, "<u4")
        size = self.size[ids]
        return self.data[np.repeat(self.begin[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())].tobytes()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> BytePairs:
    """One vocabulary per worker and rank file."""
    return BytePairs(ranks)


def encode(text: Column | str, ranks: bytes) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers; none for a null or empty text.

    Strings that look like special tokens are ordinary text.
    """
    @F.arrow_udf("binary")
    def ids(column: pa.Array) -> pa.Array:
        return pa.array(vocabulary(ranks).encode(column.fill_null("").to_pylist()), pa.binary())
    return ids(text)


def decode(ids: Column | str, ranks: bytes) -> Column:
    """Bytes of the text that packed token ids stand for; null ids give null."""
    @F.arrow_udf("binary")
    def text(column: pa.Array) -> pa.Array:
        known = vocabulary(ranks)
        return pa.array([None if one is None else known.decode(one) for one in column.to_pylist()], pa.binary())
    return text(ids)
