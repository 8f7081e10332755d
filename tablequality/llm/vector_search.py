"""Exact nearest vectors by inner product with a KD-tree per shard.

All vectors are dealt to shards of bounded size.  Each shard builds a KD-tree
by median splits along the widest dimension and keeps the tight bounding box of
every node.  A query visits nodes best first: a box bounds the inner product
of the query with anything inside it, and a search ends when the best bound
left is below the query's k-th best score.  Each query first searches one
shard; the k-th score found there goes along to all others.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablequality.session import ensure_checkpoint_dir

SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 16_384, 2_048, 256
#: Inner products up to this size are exact in doubles.
EXACT = 2**53
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class BoxTree:
    """A KD-tree over integer vectors for largest inner products.

    Vectors are arrays of doubles, or of Python integers where doubles are not exact.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.low, self.high, self.children, self.leaves = [], [], [], []
        self.ids, self.vectors = ids, vectors
        todo = [(np.argsort(ids, kind="stable"), -1, 0)]
        while todo:
            rows, parent, side = todo.pop()
            node = len(self.low)
            if parent >= 0:
                self.children[parent][side] = node
            own = vectors[rows]
            low, high = own.min(axis=0), own.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            self.children.append([-1, -1])
            axis = int((high - low).argmax())
            if len(rows) <= LEAF_ROWS or low[axis] == high[axis]:
                self.leaves.append((ids[rows], own))
                continue
            self.leaves.append(None)
            order = np.argpartition(own[:, axis], len(rows) // 2)
            half = len(rows) // 2
            todo += [(rows[np.sort(order[:half])], node, 0), (rows[np.sort(order[half:])], node, 1)]

    def bound(self, node: int, query: np.ndarray) -> float:
        """No vector in the node's box has a larger inner product with the query."""
        return np.maximum(query * self.low[node], query * self.high[node]).sum()

    def search(self, own_id: int | None, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors that score at least ``least``, without the query's own row."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)
        agenda = [(-self.bound(0, query), 0)]
        while agenda and -agenda[0][0] >= least:
            _, node = heappop(agenda)
            if self.leaves[node] is None:
                for child in self.children[node]:
                    if (most := self.bound(child, query)) >= least:
                        heappush(agenda, (-most, child))
                continue
            leaf_ids, vectors = self.leaves[node]
            found = vectors @ query
            good = (found >= least) & (leaf_ids != own_id)
            ids, scores = np.append(ids, leaf_ids[good]), np.append(scores, found[good])
            if len(ids) > k:
                order = np.argsort(ids, kind="stable")
                order = order[np.argsort(-scores[order], kind="stable")][:k]
                ids, scores = ids[order], scores[order]
            if len(ids) == k:
                least = max(least, scores.min())
        return ids, scores


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _summable(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices as doubles, or as Python integers if an inner product could be inexact in doubles."""
    largest = [max(int(m.max()), -int(m.min())) for m in matrices]
    exact = matrices[0].shape[1] * largest[0] * largest[1] <= EXACT
    return [m.astype(np.float64 if exact else object) for m in matrices]


def _search_shard(k: int):
    def run(key: tuple, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if candidates.num_rows and queries.num_rows:
            own, vectors = _summable(
                _matrix(candidates["vector"], candidates.num_rows), _matrix(queries["query"], queries.num_rows)
            )
            tree = BoxTree(candidates["vec_id"].to_numpy(), own)
            rows = zip(queries["query_id"].to_pylist(), vectors, queries["least"].to_pylist(), strict=True)
            for query_id, vector, least in rows:
                ids, scores = tree.search(query_id, vector, k, -np.inf if least in (None, LEAST) else least)
                found["query_id"] += [query_id] * len(ids)
                found["vec_id"] += ids.tolist()
                found["score"] += [min(max(int(score), LEAST), MOST) for score in scores]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return run


def quantize(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` with each component x as floor(scale * x); rows without a usable vector are dropped.

    A usable vector is not null or empty and has no null or non-finite component.
    Components beyond 64 bits become the nearest 64-bit number.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    doubles = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return doubles.where((F.size(x) > 0) & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for every query, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and an integer array ``vector``.  A vector is
    no candidate for the query with its own id; vectors of another length than
    the query's, and rows with a null id, take no part.  Vectors that are equal
    are ranked each.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, which is exact; scores beyond 64 bits count as the nearest 64-bit
    number.  An empty table gives an empty result.

    Shards hold about 16,000 vectors and meet blocks of about 2,000 queries, so
    a task's memory does not grow with the tables; only the two row counts reach
    the driver.  Each shard returns k rows per query at most.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors, queries = (t.dropna(subset=["vec_id"]).withColumn("size", F.size("vector")) for t in (vectors, queries))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    candidates = vectors.withColumn("shard", shard).withColumn("block", every_block)
    home = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(shards))
    asked = queries.select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
        F.col("size").alias("size"),
        block.alias("block"),
        home.alias("home"),
    )
    schema = "query_id long, vec_id long, score long"
    keys = ["size", "shard", "block"]

    def search(asked: DataFrame) -> DataFrame:
        own = candidates.select(*keys, "vec_id", "vector").groupBy(*keys)
        block = asked.select(*keys, "query_id", "query", "least").groupBy(*keys)
        return own.cogroup(block).applyInArrow(_search_shard(k), schema)

    at_home = search(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("long"))).checkpoint()
    reached = at_home.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    reached = reached.select("query_id", F.when(F.col("n") >= k, F.col("least")).alias("least"))
    others = (
        asked.join(reached, "query_id", "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
        .where("shard != home")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.unionByName(search(others))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
