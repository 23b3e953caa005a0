"""Merkle trees over the rows of a dataset, with a witness for every row.

Rows are appended to their tree in order. Each open subtree carries the partial
witnesses of the leaves below it; when later siblings complete a run, all of them
are extended by one step. Aligned blocks of leaves are built by different tasks,
and the roots of the blocks are appended in turn, until each tree has one root.
The roots of all trees form a last tree, whose root stands for the whole dataset.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmart.llm.numbering import numbered, stored

#: Siblings below one node, and levels that one task builds: a block has ``FANOUT ** LEVELS`` leaves.
FANOUT, LEVELS = 8, 4
WITNESS = "array<struct<before: string, after: string>>"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of some values in lower-case hex; each is written as its UTF-8 length, a colon and the value, a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


class OpenBlock:
    """A block of one tree while leaves are appended to it."""

    def __init__(self, fanout: int):
        self.fanout = fanout
        #: Per level the nodes of the run that is not complete yet, each with the witnesses of the leaves below it.
        self.runs: list[list[tuple[str, list[list[tuple[str, str]]]]]] = [[]]

    def append(self, leaf: str) -> list[tuple[str, str]]:
        """Add a leaf; the returned witness grows as its siblings arrive."""
        witness: list[tuple[str, str]] = []
        self.runs[0].append((leaf, [witness]))
        level = 0
        while len(self.runs[level]) == self.fanout:
            self._complete(level)
            level += 1
        return witness

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        for k, (_, witnesses) in enumerate(run):
            step = "".join(nodes[:k]), "".join(nodes[k + 1:])
            for witness in witnesses:
                witness.append(step)
        if level + 1 == len(self.runs):
            self.runs.append([])
        parent = hashlib.sha256("".join(nodes).encode()).hexdigest()
        self.runs[level + 1].append((parent, [witness for _, below in run for witness in below]))

    def close(self, levels: int | None) -> str:
        """The root after ``levels`` levels, or as soon as one node is left if that is None."""
        level = 0
        while level < levels if levels is not None else sum(map(len, self.runs)) > 1:
            if self.runs[level]:
                self._complete(level)
            level += 1
        return next(run[0][0] for run in self.runs if run)


def _blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Nodes (``tree``, ``at``, ``of``, ``node``, other columns) with their ``block``, its root ``top`` and the ``witness`` up to it."""
    span = fanout ** levels
    nodes = nodes.withColumn("block", F.floor(F.col("at") / span))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole blocks at a time; the rows of a block come one after the other."""
        waiting, witnesses, block, last = [], [], OpenBlock(fanout), None

        def closed() -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            top = block.close(None if rows["of"][0].as_py() <= span else levels)
            steps = pa.array([[{"before": b, "after": a} for b, a in w] for w in witnesses],
                             pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
            yield from rows.append_column("top", pa.array([top] * len(rows), pa.string())).append_column("witness", steps).to_batches()

        for batch in batches:
            start = 0
            places, numbers = batch.column("at").to_pylist(), batch.column("block").to_pylist()
            for k, leaf in enumerate(batch.column("node").to_pylist()):
                # places only grow inside a tree, so the next tree's block begins at its first place
                if last is not None and (numbers[k] != last[1] or places[k] != last[0] + 1):
                    if k > start:
                        waiting.append(batch.slice(start, k - start))
                    yield from closed()
                    waiting, witnesses, block, start = [], [], OpenBlock(fanout), k
                witnesses.append(block.append(leaf))
                last = places[k], numbers[k]
            if batch.num_rows > start:
                waiting.append(batch.slice(start))
        if waiting:
            yield from closed()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", top string, witness {WITNESS}"
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "at").mapInArrow(build, schema)


def _grown(nodes: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """The blocks of some nodes, what lies above each block (None if nothing does), and the root of each tree."""
    low = stored(_blocks(nodes, fanout, levels), "merkle")
    tops = low.groupBy("tree", "block").agg(F.first("top").alias("node"), F.first("of").alias("of"))
    if not (low.agg(F.max("of")).first()[0] or 0) > fanout ** levels:
        return low, None, tops.select("tree", F.col("node").alias("root"))
    high, above, roots = _grown(tops.select("tree", F.col("block").alias("at"), F.ceil(F.col("of") / fanout ** levels).alias("of"), "node"),
                                fanout, levels)
    return low, _joined(high, above).select("tree", F.col("at").alias("block"), F.col("witness").alias("rest")), roots


def _joined(low: DataFrame, above: DataFrame | None) -> DataFrame:
    """Nodes with the steps above their block added to their witness."""
    if above is None:
        return low
    return low.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "rest")).drop("rest")


def manifest(rows: DataFrame, tree: str, order: Sequence[str], leaf: str = "leaf", fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Every row with the ``subroot`` of its tree, the ``root`` of all trees and its ``witness`` up to the root.

    Rows with equal values in the column ``tree`` (null is a value of its own) form
    a tree, with leaves by ``order`` (nulls first) and then by the leaf itself.
    Every ``fanout`` neighbouring nodes, or what is left at the end, become one by
    hashing their concatenated hex digests, until one node remains. Trees by
    ascending value form the top tree likewise. A witness lists, from the leaf up,
    the digests ``before`` and ``after`` the node in its run. ``levels`` only sets
    the size of a task's block and changes no hash. Input columns named
    ``subroot``, ``root`` or ``witness`` are replaced; repeated rows are leaves each.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "witness")]
    # written first, so that the leaves are hashed once although the sort reads its input twice
    inner = stored(rows, "merkle-leaves").select(F.struct(F.col(tree).alias("value")).alias("tree"), F.struct(*order, F.col(leaf).alias("_leaf")).alias("_order"),
                        F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
    low, above, roots = _grown(numbered(inner, "tree", ["_order"]).drop("_order"), fanout, levels)
    forest = roots.select(F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree").alias("member"), F.col("root").alias("node"))
    top, over, root = _grown(numbered(forest, "tree", ["member"]), fanout, levels)
    ends = stored(_joined(top, over).join(F.broadcast(root), "tree")
                  .select(F.col("member").alias("tree"), F.col("node").alias("subroot"), "root", F.col("witness").alias("last")), "merkle-tops")
    # everything above a block is put together first, so that the leaves are joined once and by block
    blocks = low.select("tree", "block").distinct() if above is None else above
    upper = blocks.join(ends, "tree").withColumn("rest", F.concat("rest", "last") if above is not None else F.col("last")).drop("last")
    return _joined(low, upper).select("row.*", "subroot", "root", "witness")


def witness_hash(witness: Column | str) -> Column:
    """SHA-256 over all digests of a witness, from the leaf up and from left to right."""
    steps = F.transform(witness, lambda s: F.concat(s["before"], s["after"]))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)


def folded(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and a witness lead to; another root than the manifest's shows that the row was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))
