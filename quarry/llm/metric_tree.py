"""Exact top-k search by inner product with M-trees.

The largest inner product is the smallest Euclidean distance once every stored vector gets
one more component that makes all of them equally long. Tasks build trees over their vectors,
shard by shard, and search them best first for each block of queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ship_package

PAGE = 64  # entries of an inner node
LEAF = 1024  # vectors of a leaf
SHARD = 1 << 15  # vectors of a tree
QUERY_BLOCK = 1 << 14  # queries that one pass over the vectors answers
LARGEST = 1 << 28  # vectors with components from this size on are scored with unbounded integers


@dataclass
class Node:
    """A page of entries around a pivot. ``parent_distance`` and ``radius`` are per entry."""

    entries: np.ndarray  # numbers of vectors: members of a leaf, pivots of inner nodes
    parent_distance: np.ndarray
    radius: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def _offer(best: list[tuple[int, int]], k: int, own_id: int, ids: list[int], scores: list[int]) -> None:
    """Keep the ``k`` best of ``best``, a heap of pairs (score, -id), and the given vectors."""
    for vec_id, score in zip(ids, scores):
        if vec_id == own_id:
            continue
        if len(best) < k:
            heapq.heappush(best, (score, -vec_id))
        elif (score, -vec_id) > best[0]:
            heapq.heapreplace(best, (score, -vec_id))


def _is_large(vectors: np.ndarray) -> np.ndarray:
    return ((vectors >= LARGEST) | (vectors <= -LARGEST)).any(axis=1)


def _score_exactly(ids: np.ndarray, vectors: np.ndarray, own_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
    """Improve ``best`` with vectors whose products may pass 64 bits; such scores count as the nearest long."""
    limits = np.iinfo(np.int64)
    scores = vectors.astype(object) @ query.astype(object)
    _offer(best, k, own_id, ids.tolist(), [min(max(s, limits.min), limits.max) for s in scores])


class MTree:
    """An M-tree over integer vectors (rows of ``vectors``), built from the top."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest_query2: int = 0):
        self.ids = ids
        squares = (vectors ** 2).sum(axis=1)
        self.length2 = int(squares.max())
        # Floating point multiplies faster, and is exact as long as the scores fit 52 bits.
        exact = max(self.length2, longest_query2) < 1 << 52
        self.vectors = vectors.astype(np.float64) if exact else vectors
        self.points = np.column_stack((vectors, np.sqrt(self.length2 - squares)))
        self.root_pivot = 0
        self.root = self._build(np.arange(len(ids)), 0)

    def _distances(self, members: np.ndarray, pivot: int) -> np.ndarray:
        return np.linalg.norm(self.points[members] - self.points[pivot], axis=1)

    def _build(self, members: np.ndarray, pivot: int) -> Node:
        if len(members) <= LEAF:
            return Node(members, self._distances(members, pivot))
        pivots = members[np.linspace(0, len(members) - 1, PAGE).astype(np.int64)]
        squares = (self.points[pivots] ** 2).sum(axis=1)
        nearest = np.argmin(squares - 2 * self.points[members] @ self.points[pivots].T, axis=1)
        if (nearest == nearest[0]).all():  # copies of one vector: split by number
            nearest = np.arange(len(members)) * PAGE // len(members)
        used = np.unique(nearest)
        groups = [members[nearest == i] for i in used]
        pivots = pivots[used]
        return Node(pivots, self._distances(pivots, pivot),
                    np.array([self._distances(g, p).max() for g, p in zip(groups, pivots)]),
                    [self._build(g, p) for g, p in zip(groups, pivots)])

    def search(self, own_id: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Improve ``best``, a heap of up to ``k`` pairs (score, -id), with this tree's vectors."""
        point = np.append(query, 0.0).astype(np.float64)
        length2 = int(query @ query) + self.length2
        slack = 1e-6 * (1 + length2 ** 0.5)  # for rounding in distances

        def reach() -> float:
            return np.inf if len(best) < k else max(0, length2 - 2 * best[0][0]) ** 0.5 + slack

        def distance(numbers: np.ndarray) -> np.ndarray:
            return np.linalg.norm(self.points[numbers] - point, axis=1)

        start = float(distance(np.array([self.root_pivot]))[0])
        waiting = [(0.0, 0, start, self.root)]
        pushed = 1
        while waiting:
            bound, _, pivot_distance, node = heapq.heappop(waiting)
            limit = reach()
            if bound > limit:
                break
            # |d(query, pivot) - d(entry, pivot)| bounds d(query, entry) without computing it.
            least = np.abs(pivot_distance - node.parent_distance)
            if node.radius is None:
                entries = node.entries[least <= limit]
                scores = (self.vectors[entries] @ query).astype(np.int64)
                if len(best) == k:
                    good = scores >= best[0][0]
                    entries, scores = entries[good], scores[good]
                _offer(best, k, own_id, self.ids[entries].tolist(), scores.tolist())
                continue
            near = np.flatnonzero(least - node.radius <= limit)
            far = distance(node.entries[near])
            for i, d in zip(near.tolist(), far.tolist()):
                bound = max(0.0, d - float(node.radius[i]))
                if bound <= limit:
                    heapq.heappush(waiting, (bound, pushed, d, node.children[i]))
                    pushed += 1


def _shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, vectors = [], []
    for batch in batches:
        column = batch.column("vector")
        flat, offsets = column.flatten().to_numpy(), column.offsets.to_numpy()
        sizes, starts = np.diff(offsets), offsets[:-1] - offsets[0]
        own = np.zeros((len(batch), width), dtype=np.int64)
        for size in np.unique(sizes):
            rows, used = np.flatnonzero(sizes == size), min(size, width)
            own[rows, :used] = flat[starts[rows, None] + np.arange(used)]
        ids.append(batch.column("id").to_numpy())
        vectors.append(own)
        if sum(map(len, ids)) >= SHARD:
            yield np.concatenate(ids), np.concatenate(vectors)
            ids, vectors = [], []
    if ids and sum(map(len, ids)):
        yield np.concatenate(ids), np.concatenate(vectors)


def largest_inner_products(vectors: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    Components x count as ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; equal scores are ranked by id. Rows with a null vector, or one with null
    or non-finite components, take no part. Components and scores beyond 64 bits count as the nearest long. A shorter vector
    counts as filled up with zeros. Of queries with equal ids the smallest vector counts; rows
    with the query's id are no candidates for it.

    Queries are broadcast in blocks of ``QUERY_BLOCK``, each in one pass over the vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), scaled.alias("vector"), is_query.alias("asks"))
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    schema = "query_id long, id long, score long"
    found = spark.createDataFrame([], schema)
    for number in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas()
        width = max(map(len, part["vector"]), default=0)
        block = np.zeros((len(part), width), dtype=np.int64)
        for row, vector in zip(block, part["vector"]):
            row[:len(vector)] = vector
        shared = spark.sparkContext.broadcast((part["id"].tolist(), block))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, asked = shared.value
            best: list[list[tuple[int, int]]] = [[] for _ in ids]
            large_query = _is_large(asked)
            longest2 = int((asked[~large_query] ** 2).sum(axis=1).max(initial=0))
            for vec_ids, shard in _shards(batches, asked.shape[1]):
                large = _is_large(shard)
                tree = MTree(vec_ids[~large], shard[~large], longest2) if not large.all() else None
                for own_id, query, is_large, own in zip(ids, asked, large_query, best):
                    if tree and not is_large:
                        tree.search(own_id, query, k, own)
                    if is_large or large.any():
                        apart = large | is_large
                        _score_exactly(vec_ids[apart], shard[apart], own_id, query, k, own)
            yield pa.RecordBatch.from_pylist(
                [{"query_id": q, "id": -i, "score": s} for q, own in zip(ids, best) for s, i in own],
                schema=pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]))

        found = found.union(rows.select("id", "vector").mapInArrow(search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
