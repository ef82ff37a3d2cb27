"""Connected components of a graph of links, by union-find inside tasks and star contraction between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import Scratch


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links that one task sees by a link from each node to the least node it reaches."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while (up := parent.setdefault(top, top)) != top:
                top = up
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if root(x) != x]
        yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()), "b": pa.array([parent[x] for x in nodes], pa.int64())})


def _ends_at_least(links: DataFrame) -> bool:
    """True if every node has one link down, to a node that has none; then that is its component's least."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("down")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.down").alias("n_down"), F.min("end.down").alias("least"))
    return nodes.where("n_down > least").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(id, component) for every node of `links` (a long, b long) but the least of its component.

    Large-star and small-star steps alternate until each node is linked to its component's
    least alone, which takes about the logarithm of the longest path. Each turn is one written table.
    """
    edges = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # joined on the inverted number, so that the least neighbours, which were grouped by the
    # number itself, are dealt anew: only then can a node with very many links be split over tasks
    same_node = F.bitwise_not("a") == F.bitwise_not("node")
    links, turn = scratch.write(edges(edges(links).distinct().mapInArrow(_union_find, "a long, b long")).distinct(), f"{name}-0"), 0
    while not _ends_at_least(links):
        # each node's larger neighbours move to its least neighbour
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        large = both.where("b > a").join(least, same_node).select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        # then each node and its smaller neighbours move to the least of them
        down = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        small = large.join(down, same_node).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        turn += 1
        links = scratch.write(edges(small).distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
