"""Moves a sharded corpus to new shard capacities while moving the fewest bytes.

The old shards' sizes and the new shards' capacities form a transport problem: a byte
that stays in its shard costs nothing, a byte that moves costs one. Its minimum-cost flow
says how much each old shard sends to each new one. Documents travel in blocks, so the
plan stays small whatever the size of the corpus, and only shards that gain or lose a
block are written again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that each old shard is divided into.
BLOCKS = 1024
#: Parts of a new shard that different tasks may write.
SLICES = 64


def minimum_cost_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Units to send from each source to each target at the least total cost.

    Successive shortest paths: each round sends as much as fits along the cheapest path
    that may also take back earlier flow. Capacities must suffice for the supply.
    """
    flow = np.zeros((len(supply), len(capacity)), dtype=np.int64)
    left, room = np.array(supply, dtype=np.int64), np.array(capacity, dtype=np.int64)
    if left.sum() > room.sum():
        raise ValueError("the capacities are less than the supply")
    while left.any():
        to_source, to_target = np.where(left > 0, 0.0, np.inf), np.full(len(capacity), np.inf)
        by_target, by_source = np.full(len(supply), -1), np.full(len(capacity), -1)
        while True:
            # a way counts only if it is truly shorter, so the ways found have no circles
            ahead = to_source[:, None] + cost
            nearer = ahead.min(axis=0) < to_target - 1e-9
            by_source[nearer], to_target[nearer] = ahead.argmin(axis=0)[nearer], ahead.min(axis=0)[nearer]
            back = np.where(flow > 0, to_target[None] - cost, np.inf)
            better = back.min(axis=1) < to_source - 1e-9
            if not better.any():
                break
            by_target[better], to_source[better] = back.argmin(axis=1)[better], back.min(axis=1)[better]
        target = int(np.where(room > 0, to_target, np.inf).argmin())
        path, amount, at = [], int(room[target]), target
        while True:
            source = int(by_source[at])
            path.append((source, at, 1))
            if by_target[source] < 0:
                break
            at = int(by_target[source])
            path.append((source, at, -1))
            amount = min(amount, int(flow[source, at]))
        amount = min(amount, int(left[source]))
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[source] -= amount
        room[target] -= amount
    return flow


def assign_blocks(blocks: pd.DataFrame, capacity: list[int], cost: np.ndarray) -> pd.DataFrame:
    """`blocks` (old, block, size, n) with the new shard of each and the rows before it there.

    Large blocks follow the flow first. Then small ones move between the fullest and the
    emptiest shard as long as that brings them closer to their capacities.
    """
    supply = np.zeros(len(cost), dtype=np.int64)
    np.add.at(supply, blocks["old"].to_numpy(), blocks["size"].to_numpy())
    need = minimum_cost_flow(supply.tolist(), capacity, cost).astype(float)
    blocks = blocks.sort_values(["size", "old", "block"], ascending=[False, True, True]).reset_index(drop=True)
    sizes, shards = blocks["size"].to_numpy(), np.zeros(len(blocks), dtype=np.int64)
    for i, (old, size) in enumerate(zip(blocks["old"].tolist(), sizes.tolist())):
        shards[i] = need[old].argmax()
        need[old, shards[i]] -= size
    over = np.bincount(shards, sizes, minlength=len(capacity)) - np.array(capacity)
    for _ in range(4 * len(blocks)):
        full, empty = int(over.argmax()), int(over.argmin())
        own, gap = np.flatnonzero(shards == full), over[full] - over[empty]
        own = own[sizes[own] < gap]
        if not len(own):
            break
        best = own[np.abs(sizes[own] - gap / 2).argmin()]
        shards[best] = empty
        over[full] -= sizes[best]
        over[empty] += sizes[best]
    blocks = blocks.assign(shard=shards).sort_values(["shard", "old", "block"])
    return blocks.assign(before=blocks.groupby("shard")["n"].cumsum() - blocks["n"])


def reshard(docs: DataFrame, old_shard: str, shards: int, key: str = "doc_id", text: str = "text", weights: list[float] | None = None) -> DataFrame:
    """`docs` with size, shard (0 to shards - 1), slot, moved and from_shard.

    `old_shard` names a column with the present shard, from 0; a null one counts as 0.
    `weights` are the new shards' shares of the bytes, equal by default. A document's size
    is its text's UTF-8 bytes plus 1, so 1 for a null text. Repeated rows are documents of their own. Slots number a shard's documents from 0 without gaps.
    Columns with these names are replaced. The result is the plan only, see `rewrite_shards`.
    """
    new = ("size", "shard", "slot", "moved", "from_shard")
    kept = [c for c in docs.columns if c.lower() not in new or c == old_shard]
    placed = docs.select(*kept, (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size of row"), F.coalesce(F.col(old_shard), F.lit(0)).cast("int").alias("old of row"), F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int").alias("block of row"))
    sums = placed.groupBy("old of row", "block of row").agg(F.sum("size of row").alias("size"), F.count("*").alias("n")).toPandas()
    sums.columns = ["old", "block", "size", "n"]
    total, olds = int(sums["size"].sum()), int(sums["old"].max() + 1) if len(sums) else 1
    ends = np.cumsum(weights or [1 / shards] * shards)
    capacity = np.diff(np.round(ends / ends[-1] * total).astype(np.int64), prepend=0).tolist()
    cost = 1.0 - np.eye(olds, shards)
    plan = assign_blocks(sums, capacity, cost) if len(sums) else sums.assign(shard=0, before=0)
    # one row for each block of an old shard, whatever the size of the corpus
    table = docs.sparkSession.createDataFrame(plan[["old", "block", "shard", "before"]].astype("int64"), "`old of row` int, `block of row` int, `shard of row` int, `before of row` long")
    # one shuffle both numbers the rows and brings those of a shard together for writing
    slices = ["shard of row", "slice of row"]
    within = Window.partitionBy(*slices, "old of row", "block of row").orderBy(F.col(key), F.xxhash64(text))
    targets = placed.join(F.broadcast(table), ["old of row", "block of row"]).withColumn("slice of row", F.col("block of row") % SLICES)
    found = targets.repartition(*slices).withColumn("slot of row", F.col("before of row") + F.row_number().over(within) - 1)
    own = [c for c in kept if c.lower() not in new]
    return found.select(*own, F.col("size of row").alias("size"), F.col("shard of row").alias("shard"), F.col("slot of row").alias("slot"), (F.col("shard of row") != F.col("old of row")).alias("moved"), F.col("old of row").alias("from_shard"))


def rewrite_shards(resharded: DataFrame, path: str) -> DataFrame:
    """Writes the shards that gain or lose documents to `path`, one folder for each, and returns all rows.

    Rows of a shard that keeps all its documents and gains none are read from where they are.
    """
    moves = resharded.where("moved").select("from_shard", "shard").distinct().collect()  # pairs of shards
    affected = sorted({s for row in moves for s in row})
    changed = resharded.where(F.col("shard").isin(affected)) if affected else resharded.limit(0)
    changed.write.partitionBy("shard").parquet(path)
    new = resharded.sparkSession.read.schema(changed.schema).parquet(path).select(resharded.columns)
    return new.union(resharded.where(~F.col("shard").isin(affected))) if affected else resharded
