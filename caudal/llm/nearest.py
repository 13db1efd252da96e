"""Approximate nearest neighbours with a forest of random-projection trees.

Rows are dealt into blocks of about BLOCK_ROWS. Each block grows TREES trees, whose nodes
split their rows at the median of a random projection. For a query, the leaves of all trees
of a block stand in one queue, ordered by the largest margin by which the query misses the
way to them; leaves are opened until SHARE of the block (LEAST_ROWS at least) has been seen, and those rows are
ranked by their exact distance. The best of all blocks are merged. Queries travel in blocks
too, so a task holds a bounded number of rows of either side.

Vectors that are NULL, zero, or hold a NULL or non-finite component take no part, and a
query is never its own neighbour. Equal distances go to the smaller vec_id. Vectors must
have one length. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048
TREES = 16
LEAF_ROWS = 40
SHARE = 0.65
LEAST_ROWS = 1_000


class Forest:
    """Trees as arrays: node directions, thresholds, children; leaves with their rows."""

    def __init__(self, rows: np.ndarray, seed: int):
        self.rng = np.random.default_rng(seed)
        self.rows = rows
        self.directions, self.cuts, self.parents, self.sides = [], [], [], []
        self.leaves: list[tuple[int, bool, np.ndarray]] = []
        for _ in range(TREES):
            self._grow(np.arange(len(rows)), -1, False)

    def _grow(self, members: np.ndarray, parent: int, side: bool) -> None:
        pending = [(members, parent, side)]
        while pending:
            members, parent, side = pending.pop()
            if len(members) <= LEAF_ROWS:
                self.leaves.append((parent, side, members))
                continue
            direction = self.rng.normal(size=self.rows.shape[1])
            direction /= np.linalg.norm(direction)
            place = self.rows[members] @ direction
            order = np.argsort(place, kind="stable")
            half = len(order) // 2
            node = len(self.cuts)
            self.directions.append(direction)
            self.cuts.append((place[order[half - 1]] + place[order[half]]) / 2)
            self.parents.append(parent)
            self.sides.append(side)
            pending += [(members[order[:half]], node, False), (members[order[half:]], node, True)]

    def candidates(self, queries: np.ndarray, share: float):
        """For each query, the rows of the leaves that come first in its queue."""
        misses = np.zeros((len(queries), len(self.cuts), 2))
        if self.cuts:
            margin = queries @ np.array(self.directions).T - np.array(self.cuts)
            misses[:, :, 0], misses[:, :, 1] = np.maximum(margin, 0), np.maximum(-margin, 0)
            for node, (parent, side) in enumerate(zip(self.parents, self.sides)):
                if parent >= 0:  # parents come before their children
                    misses[:, node] = np.maximum(misses[:, node], misses[:, parent, int(side), None])
        reach = np.stack([misses[:, p, int(s)] if p >= 0 else np.zeros(len(queries))
                          for p, s, _ in self.leaves], axis=1)
        for queue in np.argsort(reach, axis=1, kind="stable"):
            seen = np.zeros(len(self.rows), bool)
            count = 0
            for i, leaf in enumerate(queue):
                seen[self.leaves[leaf][2]] = True
                if i % 8 == 7 and (count := int(seen.sum())) >= max(share * len(seen), LEAST_ROWS):
                    break
            yield np.flatnonzero(seen)


def _usable(v: Column) -> Column:
    return (v.isNotNull() & (F.size(v) > 0) & F.exists(v, lambda x: x != 0)
            & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score) of the `k` nearest of `vectors(vec_id, embedding)` found
    for every row that `is_query` selects; `score` is the Euclidean distance."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(_usable(F.col("v")))
    queries = rows.where(is_query)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    everywhere = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    index = rows.select("vec_id", "v", deal(blocks).alias("block"), everywhere(groups, "part"))
    asked = queries.select("vec_id", "v", deal(groups).alias("part"), everywhere(blocks, "block"))

    def search(key, found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            found = found.sort_values("vec_id", kind="stable")
            ids, x, q = found["vec_id"].to_numpy(), np.stack(found["v"]), np.stack(asked["v"])
            for query, vector, near in zip(asked["vec_id"], q, Forest(x, int(key[0])).candidates(q, share)):
                near = near[ids[near] != query]
                distance = np.sqrt(((x[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (index.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
