"""Exact ranked search for a set of queries, with blocks of similar documents.

Tasks index their documents shard by shard. The documents that hold a term are clustered into
blocks by similarity, and each block keeps the largest value of every coordinate. The sum of these
over a query's terms bounds the score of all its documents, so a block is skipped only if none of
them can reach the query's results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, as_bytes, ranges
from quarry.session import checkpoint_dir, ship_package

PASS_BYTES = 4 << 20  # query text that one pass over the documents answers
SHARD = 1 << 20  # postings that a task indexes at once
BLOCK = 64  # documents of a block, about
SKETCH = 32  # dimensions in which documents are compared for clustering
UNIT = 1_000_000_000

# Terms are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERMS).split()


@dataclass
class Queries:
    """Sorted term numbers of each query, and for each term the queries that hold it."""

    terms: list[np.ndarray]
    weights: np.ndarray

    def __post_init__(self) -> None:
        owner = np.repeat(np.arange(len(self.terms)), [len(t) for t in self.terms])
        flat = np.concatenate(self.terms) if self.terms else np.zeros(0, dtype=np.int64)
        order = np.argsort(flat, kind="stable")
        self.holding = np.split(owner[order], np.searchsorted(flat[order], np.arange(1, len(self.weights))))


class Best:
    """The ``k`` highest scores of each query; equal scores go by document id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in range(queries)]
        self.least = np.ones(queries)  # a score has to be positive

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[query]
        if good.any():
            scores, ids = np.append(self.found[query][0], scores[good]), np.append(self.found[query][1], ids[good])
            first = np.lexsort((ids, -scores))[:self.k]
            self.found[query] = scores[first], ids[first]
            if len(first) == self.k:
                self.least[query] = scores[first[-1]]


class Shard:
    """Documents as sparse vectors of what each term adds to a score."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.ids, self.sizes, self.terms, self.values = ids, sizes, terms, values
        self.starts = np.cumsum(sizes) - sizes
        doc = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(terms, kind="stable")
        self.postings = np.split(doc[order], np.searchsorted(terms[order], np.arange(1, n_terms)))
        self.largest = np.zeros(n_terms)
        np.maximum.at(self.largest, terms, values)
        # Signed sums of coordinates keep inner products about, in few dimensions.
        signs = np.random.default_rng(7).choice([-1.0, 1.0], (n_terms, SKETCH))
        self.sketch = np.zeros((len(ids), SKETCH))
        for start in range(0, len(terms), 1 << 16):
            part = slice(start, start + (1 << 16))
            np.add.at(self.sketch, doc[part], signs[terms[part]] * values[part, None])

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of ``docs``, and the number in ``docs`` that each belongs to."""
        sizes = self.sizes[docs]
        return ranges(self.starts[docs], sizes), np.repeat(np.arange(len(docs)), sizes)

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Sum of each document's values over the terms marked in ``wanted``."""
        at, number = self._entries(docs)
        counts = wanted[self.terms[at]]
        total = np.zeros(len(docs), dtype=np.int64)
        np.add.at(total, number[counts], self.values[at[counts]])
        return total

    def blocks(self, docs: np.ndarray) -> np.ndarray:
        """The block of each document: that of the most similar of some documents of the list."""
        pivots = docs[np.linspace(0, len(docs) - 1, -(-len(docs) // BLOCK)).astype(np.int64)]
        lengths = np.linalg.norm(self.sketch[pivots], axis=1)
        return np.argmax(self.sketch[docs] @ (self.sketch[pivots] / np.maximum(lengths, 1e-9)[:, None]).T, axis=1)

    def search(self, queries: Queries, best: Best) -> None:
        """Add this shard's documents to the results, list by list from the weightiest term on."""
        seen = [np.zeros(0, dtype=np.int64)] * len(queries.terms)
        rest = np.array([self.largest[t].sum() for t in queries.terms])
        for term in np.argsort(-self.largest, kind="stable").tolist():
            docs = self.postings[term]
            if not len(docs):
                break
            # Documents not met yet hold only terms of the lists that are left.
            asking = queries.holding[term]
            asking = asking[rest[asking] >= best.least[asking]]
            rest[queries.holding[term]] -= self.largest[term]
            if not len(asking):
                continue
            block = self.blocks(docs)
            column = np.full(len(self.largest), -1)
            used = np.unique(np.concatenate([queries.terms[q] for q in asking]))
            column[used] = np.arange(len(used))
            at, number = self._entries(docs)
            inside = column[self.terms[at]] >= 0
            at, number = at[inside], number[inside]
            summary = np.zeros((block.max() + 1, len(used)))
            np.maximum.at(summary, (block[number], column[self.terms[at]]), self.values[at])
            for q in asking.tolist():
                bound = summary[:, column[queries.terms[q]]].sum(axis=1)
                open_docs = np.setdiff1d(docs[(bound >= best.least[q])[block]], seen[q])
                if len(open_docs):
                    seen[q] = np.union1d(seen[q], open_docs)
                    wanted = np.zeros(len(self.largest), dtype=bool)
                    wanted[queries.terms[q]] = True
                    best.add(q, self.scores(open_docs, wanted), self.ids[open_docs])


def _shards(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Shard]:
    waiting, held = [], 0

    def shard() -> Shard:
        ids, lengths, sizes, terms, counts = (np.concatenate(parts) for parts in zip(*waiting))
        norm = np.repeat(10 + 90 * lengths * n_docs // n_terms, sizes)
        return Shard(ids, sizes, terms, weights[terms] * (UNIT * counts // (1000 * counts + 8 * norm)), len(weights))

    for batch in batches:
        terms, counts = batch.column("terms"), batch.column("counts")
        waiting.append((batch.column("id").to_numpy(), batch.column("length").to_numpy(), np.diff(terms.offsets.to_numpy()).astype(np.int64),
                        terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)))
        held += len(waiting[-1][3])
        if held >= SHARD:
            yield shard()
            waiting, held = [], 0
    if held:
        yield shard()


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id") -> DataFrame:
    """For each item, the ``k`` documents with the highest scores above 0.

    Scores are those of BM25 in integers: each of the item's different terms adds its weight times
    its damped frequency in the document. Returns ``item`` (the item's id), ``rank`` from 1, ``id``
    and ``score``; equal scores are ranked by id. Items with equal ids are one item. Null texts have
    no terms; documents without an id count in the statistics but aren't returned; repeated rows are
    documents of their own.

    Items are broadcast in blocks of ``PASS_BYTES``, each in one pass over the documents.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.coalesce(text_col, F.lit("")).alias("text"))
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    item_type = items.schema["item"].dataType.simpleString()
    schema = f"item {item_type}, id long, score long"
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).collect()
        if part:
            found = found.union(_search(docs, part, k, schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def _search(docs: DataFrame, items: list, k: int, schema: str) -> DataFrame:
    """The best documents of each task for the given items."""
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    held: dict[object, set[int]] = {}
    for item, text in items:
        held.setdefault(item, set()).update(numbers.setdefault(t, len(numbers)) for t in terms_of(text.encode()))
    known = spark.sparkContext.broadcast(numbers)

    def count(block: pa.RecordBatch) -> list[pa.Array]:
        lengths, ends, terms, counts = [], [0], [], []
        number = known.value
        for text in as_bytes(block.column("text")):
            words = terms_of(text)
            own = Counter(filter(number.__contains__, words))
            lengths.append(len(words))
            terms += map(number.__getitem__, own)
            counts += own.values()
            ends.append(len(terms))
        return [pa.array(lengths, pa.int64()), *(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32()))
                                                 for x in (terms, counts))]

    counted = add_columns(docs, "text", "length long, terms array<int>, counts array<int>", count, drop=["text"]).checkpoint()
    n_docs, n_terms = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    # One row per term of the items.
    holding = np.zeros(len(numbers), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
    names = list(held)
    queries = spark.sparkContext.broadcast(Queries([np.array(sorted(held[i]), dtype=np.int64) for i in names], weights))
    item_type = docs.sparkSession.createDataFrame([], schema).schema["item"].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(names), k)
        for shard in _shards(batches, queries.value.weights, n_docs, n_terms):
            shard.search(queries.value, best)
        sizes = [len(scores) for scores, _ in best.found]
        scores, ids = (np.concatenate([pair[i] for pair in best.found]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(names)), sizes)), pa.array(ids), pa.array(scores)],
                                         names=["number", "id", "score"])

    results = counted.where("id is not null").mapInArrow(search, "number long, id long, score long")
    named = spark.createDataFrame(list(enumerate(names)), f"number long, item {item_type.simpleString()}")
    return results.join(F.broadcast(named), "number").select("item", "id", "score")
