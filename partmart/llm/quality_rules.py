"""Rule-based quality filter of texts as a short-circuit cascade.

Every text gets a few basic statistics. Texts that pass the basic limits run
through a list of rules, each of which looks only at what the rules before it
left. Cost and selectivity of each rule are estimated on a sample, and the
rules run in order of texts rejected per second. The order changes the time
taken and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmart.llm.words import SPACE, Texts, Words, in_chunks, joined, per_doc

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
#: 1 for the first byte of every character, 0 for the bytes that continue one.
FIRST_BYTE = ((np.arange(256) & 0xC0) != 0x80).astype(np.int64)
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTER = UPPER.copy()
LETTER[97:123] = LETTER[128:] = True

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def per_text(texts: Texts, amounts: np.ndarray) -> np.ndarray:
    """Sum of an amount per byte over each text."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(amounts, dtype=np.int64)])
    return total[texts.offsets[1:]] - total[texts.offsets[:-1]]


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    out = np.zeros(len(texts), np.int64)
    for i in range(len(texts)):
        lines = [line for line in texts.text(i).split(b"\n") if line and not line.isspace()]
        out[i] = len(lines) - len(set(lines))
    return out


def repeated_words(words: Words, window: int) -> np.ndarray:
    """Words inside a run of ``window`` words that the same text holds twice or more."""
    start, h = words.windows(words.hashes(), window)
    h = joined(h, words.doc[start].astype(np.uint64))
    order = np.argsort(h)
    same = h[order][1:] == h[order][:-1]
    twice = np.zeros(len(h), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + window + 1, np.int64)
    edges[start[twice]] += 1
    edges[start[twice] + window] -= 1
    return per_doc(words, (np.cumsum(edges)[:len(words)] > 0).astype(np.int64))


def statistics(texts: Texts) -> np.ndarray:
    """The columns named in ``STATISTICS``, one row per text."""
    words = texts.words()
    return np.stack([
        words.counts,
        per_text(texts, FIRST_BYTE[texts.data] * ~SPACE[texts.data]),
        per_text(texts, SYMBOL[texts.data]),
        repeated_lines(texts),
        repeated_words(words, 5),
    ], axis=1).astype(np.int64)


def base_failed(stats: np.ndarray, min_words: int = 10, max_repeat_pct: int = 20) -> np.ndarray:
    """Texts of fewer than ``min_words`` words, or with more than that percent of repeated words."""
    return (stats[:, 0] < min_words) | (100 * stats[:, 4] > max_repeat_pct * stats[:, 0])


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def marked_words(texts: Texts) -> np.ndarray:
    """Over a tenth as many symbol characters as words."""
    return per_text(texts, SYMBOL[texts.data]) > 0.1 * texts.words().counts


def shouting(texts: Texts) -> np.ndarray:
    """Over half of the letters are capitals A to Z."""
    return share(per_text(texts, UPPER[texts.data]), per_text(texts, LETTER[texts.data] & (FIRST_BYTE[texts.data] > 0))) > 0.5


def few_letters(texts: Texts) -> np.ndarray:
    """Under 70 percent of the words hold a letter."""
    words = texts.words()
    total = np.concatenate([[0], np.cumsum(LETTER[texts.data])])
    return share(per_doc(words, (total[words.ends] > total[words.starts]).astype(np.int64)), words.counts) < 0.7


def odd_word_length(texts: Texts) -> np.ndarray:
    """Mean word length below 2 or above 20 characters."""
    mean = share(per_text(texts, FIRST_BYTE[texts.data] * ~SPACE[texts.data]), texts.words().counts)
    return (mean < 2) | (mean > 20)


def echoing_words(texts: Texts) -> np.ndarray:
    """Over a tenth of the words equal the word before them."""
    words = texts.words()
    h = words.hashes()
    again = np.zeros(len(words), np.int64)
    again[1:] = (h[1:] == h[:-1]) & (words.doc[1:] == words.doc[:-1])
    return share(per_doc(words, again), words.counts) > 0.1


def echoing_lines(texts: Texts) -> np.ndarray:
    """Over 30 percent of the lines repeat an earlier one."""
    return share(repeated_lines(texts), per_text(texts, texts.data == 10) + 1) > 0.3


Rule = Callable[[Texts], np.ndarray]
RULES: dict[str, Rule] = {rule.__name__: rule for rule in (
    marked_words, shouting, few_letters, odd_word_length, echoing_words, echoing_lines)}


def chosen(texts: Texts, keep: np.ndarray) -> Texts:
    """Some of the texts, side by side again."""
    length = np.diff(texts.offsets)
    return Texts(texts.data[np.repeat(keep, length)], np.concatenate([[0], np.cumsum(length[keep])]))


def survivors(texts: Texts, open_: np.ndarray, rules: Iterable[Rule]) -> np.ndarray:
    """Which of the texts marked in ``open_`` no rule rejects; each rule sees only what is left."""
    kept = open_.copy()
    for rule in rules:
        if not kept.any():
            break
        kept[np.flatnonzero(kept)[rule(chosen(texts, kept))]] = False
    return kept


def rule_order(sample: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES) -> list[str]:
    """Names of the rules by texts rejected per second on a sample, the best first.

    The executors time the rules on the sample's texts that pass the basic
    limits; only one row per rule and batch reaches the driver. On an empty
    sample the given order stays.
    """
    def timed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in in_chunks(batch.column(0)):
                open_ = chosen(texts, ~base_failed(statistics(texts)))
                rows = []
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected = int(rule(open_).sum()) if len(open_) else 0
                    rows.append((name, time.perf_counter() - began, rejected))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["rule", "s", "n"])

    cost = {r.rule: r.rate for r in sample.select(text).mapInArrow(timed, "rule string, s double, n bigint")
            .groupBy("rule").agg((F.sum("n") / F.sum("s")).alias("rate")).collect()}
    return sorted(rules, key=lambda name: -cost.get(name, 0))


def judged(text: Column | str, order: list[str], rules: dict[str, Rule] = RULES) -> Column:
    """Struct of the text's ``STATISTICS``, ``base_failed`` and ``kept``.

    A null text counts as empty and fails the basic limits. ``kept`` is false
    for texts that fail them and otherwise the verdict of the cascade.
    """
    @F.arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS) + ", base_failed boolean, kept boolean")
    def judge(column: pa.Array) -> pa.Array:
        parts = [np.zeros((0, len(STATISTICS) + 2), np.int64)]
        for _, texts in in_chunks(column):
            stats = statistics(texts)
            failed = base_failed(stats)
            kept = survivors(texts, ~failed, [rules[name] for name in order])
            parts.append(np.column_stack([stats, failed, kept]))
        out = np.concatenate(parts)
        return pa.StructArray.from_arrays(
            [*(pa.array(out[:, k]) for k in range(len(STATISTICS))), *(pa.array(out[:, k] > 0) for k in (-2, -1))],
            [*STATISTICS, "base_failed", "kept"])
    return judge(text)
