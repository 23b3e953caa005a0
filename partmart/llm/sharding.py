"""Documents packed into few shards of a fixed capacity, equal texts always together.

Groups of equal texts are packed by best fit decreasing: the largest group first,
each into the shard with the least room that still holds it. Groups of one size
are alike, so only the number of groups per size is needed to pack them; a
balanced tree of the shards' room finds the tightest one. The groups, sorted by
size, then take their places in that plan in parallel.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmart.llm.numbering import numbered, stored

#: Groups with more than this share of all rows are looked up by broadcast; there are fewer than 1 / HOT of them.
HOT = 0.001


class Node:
    __slots__ = ("key", "weight", "left", "right")

    def __init__(self, key: tuple[int, int], weight: float):
        self.key, self.weight, self.left, self.right = key, weight, None, None


class Room:
    """The free room of the open shards in a search tree that random weights keep balanced."""

    def __init__(self):
        self.root: Node | None = None
        self.draw = random.Random(0)

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        self.root = self._merge(self._merge(low, Node((room, shard), self.draw.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that holds ``size`` (the first opened on ties)."""
        node, best = self.root, None
        while node:
            if node.key[0] >= size:
                best, node = node.key, node.left
            else:
                node = node.right
        if best:
            low, high = self._split(self.root, best)
            self.root = self._merge(low, self._split(high, (best[0], best[1] + 1))[1])
        return best

    def _split(self, node: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
        """The nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, high = self._split(node.right, key)
            return node, high
        low, node.left = self._split(node.left, key)
        return low, node

    def _merge(self, low: Node | None, high: Node | None) -> Node | None:
        if low is None or high is None:
            return low or high
        if low.weight > high.weight:
            low.right = self._merge(low.right, high)
            return low
        high.left = self._merge(low, high.left)
        return high


@dataclass
class Plan:
    """Shards for groups sorted by falling size: the groups from place ``start[i]`` on go to ``shard[i]``."""

    start: list[int]
    shard: list[int]
    shards: int


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int, most: int | None = None) -> Plan | None:
    """Pack groups, given as falling sizes with the number of groups of each, into shards of ``capacity``.

    A group beyond the capacity gets a shard of its own. None if more than ``most`` shards are needed.
    """
    room, plan, place = Room(), Plan([], [], 0), 0
    for size, groups in sizes:
        while groups:
            found = room.take_tightest(size)
            if not found:
                if plan.shards == most:
                    return None
                found = max(capacity, size), plan.shards
                plan.shards += 1
            free, shard = found
            # the shard stays the tightest one for this size until it is too full for another such group
            fit = min(groups, free // size)
            plan.start.append(place)
            plan.shard.append(shard)
            room.add(free - fit * size, shard)
            place += fit
            groups -= fit
    return plan


def least_capacity(sizes: list[tuple[int, int]], shards: int) -> Plan:
    """The plan for the least capacity at which best fit decreasing needs no more than ``shards`` shards.

    Groups larger than an even share of what is left get shards of their own first.
    """
    sizes = [s for s in sizes if s[1]]
    total, alone = sum(s * n for s, n in sizes), 0
    rest = list(sizes)
    while rest and alone < shards - 1 and rest[0][0] * (shards - alone) > total:
        size, groups = rest[0]
        total -= size
        alone += 1
        rest = rest[1:] if groups == 1 else [(size, groups - 1), *rest[1:]]
    bins = shards - alone
    low = max(-(-total // bins), rest[0][0] if rest else 0)
    step, high, packed = 1, low, best_fit_decreasing(rest, low, bins)
    while packed is None:  # first a capacity that is enough, then the least one
        low, high, step = high + 1, high + step, 2 * step
        packed = best_fit_decreasing(rest, high, bins)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit_decreasing(rest, middle, bins)
        if tried:
            packed, high = tried, middle
        else:
            low = middle + 1
    return Plan([*range(alone), *(alone + p for p in packed.start)], [*range(alone), *(alone + s for s in packed.shard)], shards)


def packed(docs: DataFrame, capacity: int | None = None, shards: int | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus one for the line end; a null text
    counts as an empty one. Give either ``capacity``, the bytes of a shard, for as few
    shards as best fit decreasing needs, or ``shards`` for that many shards of as
    equal sizes as it reaches. Rows with equal texts share a shard. ``slot`` counts
    from 0 in each shard by ascending ``doc_id`` (missing ids first). The driver
    holds one number per distinct group size: at most √(2 × all bytes) numbers.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("text_key")), "shard-rows")
    groups = rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.sum("size").alias("bytes"))
    groups = numbered(groups.withColumn("all", F.lit(0)), "all", [F.desc("bytes"), "text_key"])
    counts = groups.groupBy("bytes").agg(F.count("*").alias("n")).orderBy(F.desc("bytes")).toArrow()
    sizes = list(zip(counts["bytes"].to_pylist(), counts["n"].to_pylist(), strict=True))
    plan = least_capacity(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)
    plan = docs.sparkSession.sparkContext.broadcast((np.array(plan.start, np.int64), np.array(plan.shard, np.int64)))

    @F.arrow_udf("bigint")
    def shard_at(place: pa.Array) -> pa.Array:
        start, shard = plan.value
        return pa.array(shard[np.searchsorted(start, place.to_numpy(), "right") - 1])

    dealt = stored(groups.select("text_key", "copies", shard_at("at").alias("shard")), "shard-groups")
    often = F.broadcast(dealt.where(F.col("copies") > HOT * rows.count()).drop("copies"))
    seldom = rows.join(often, "text_key", "left_anti").join(dealt.drop("copies"), "text_key")
    placed = rows.join(often, "text_key").unionByName(seldom)
    return numbered(placed.drop("text_key"), "shard", ["doc_id", "text_crc32"], at="slot", of="_rows").drop("_rows")
