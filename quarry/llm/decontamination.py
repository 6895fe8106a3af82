"""Benchmark decontamination: find passages of evaluation items in training documents.

Every task indexes its documents shard by shard (an FM-index over word numbers) and looks
up all word windows of the benchmark in it, so documents are never shuffled.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, as_bytes
from quarry.llm.suffixes import FMIndex

# Runs of digits, lower-case a-z and non-ASCII characters, after lower-casing A-Z.
WORD_BYTES = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD_TEXT = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Benchmark text that one pass over the documents looks up; a larger benchmark takes more passes.
PASS_BYTES = 8 << 20

END, OTHER = 0, 1  # symbols of the index: end of the shard, and any word outside the benchmark

FIELDS = ("n_words long, spans array<struct<word_start:long,word_end:long,char_start:long,char_end:long>>, "
          "items array<string>")
SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("word_start", "word_end", "char_start", "char_end")]))


class Phrases:
    """The distinct word windows of some benchmark items and the items that hold each."""

    def __init__(self, items: pd.DataFrame, window: int):
        self.symbols: dict[bytes, int] = {}
        rows, owners = [], []
        for item, text in zip(items["item"], items["text"]):
            words = WORD_BYTES.findall((text or "").encode().lower())
            codes = [self.symbols.setdefault(w, len(self.symbols) + 2) for w in words]
            width = min(window, len(codes))
            for start in range(len(codes) - width + 1) if codes else ():
                rows.append([-1] * (window - width) + codes[start:start + width])
                owners.append(item)
        windows = np.array(rows, dtype=np.int64).reshape(-1, window)
        self.windows, number = np.unique(windows, axis=0, return_inverse=True)
        self.items: list[set[str]] = [set() for _ in self.windows]
        for i, item in zip(number.ravel(), owners):
            if item is not None:
                self.items[i].add(item)
        self.shortest = int((self.windows >= 0).sum(axis=1).min()) if len(self.windows) else window

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window number of every occurrence in a sequence that ends with OTHER."""
        known = codes > OTHER
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        # A window lies inside a run of benchmark words; other runs need no index.
        long_enough = ends - starts >= self.shortest
        if not long_enough.any():
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        change = np.zeros(len(codes) + 2, dtype=np.int8)
        change[starts[long_enough]] += 1
        change[ends[long_enough] + 1] -= 1  # with the word after the run, which separates runs
        origin = np.flatnonzero(np.cumsum(change[:len(codes)]))
        index = FMIndex(np.append(codes[origin], END), len(self.symbols) + 2)
        at, number = index.search(self.windows)
        return origin[at], number


def _char_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Maximal runs of hit words, as word and character positions."""
    words = [m.span() for m in WORD_TEXT.finditer(text.lower().decode())]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return [{"word_start": int(a), "word_end": int(b), "char_start": words[a][0], "char_end": words[b - 1][1]}
            for a, b in zip(edges[::2], edges[1::2])]


def _scan(texts: list[bytes], spans: list[list[dict[str, int]]], items: list[list[str]],
          phrases: Phrases) -> list[pa.Array]:
    """Add what is found in ``texts`` to the spans and items known of each."""
    get, pieces = phrases.symbols.get, []
    for text in texts:
        words = WORD_BYTES.findall(text.lower())
        pieces.append(np.fromiter(map(get, words, repeat(OTHER)), dtype=np.int64, count=len(words)))
        pieces.append(np.array([OTHER]))
    lengths = np.array([len(p) for p in pieces[::2]], dtype=np.int64)
    first = np.cumsum(lengths + 1) - lengths - 1
    codes = np.concatenate(pieces)
    at, number = phrases.find(codes)
    width = (phrases.windows[number] >= 0).sum(axis=1)
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + width, -1)
    hit = np.cumsum(change)[:-1] > 0
    row = np.searchsorted(first, at, side="right") - 1
    found = np.unique(np.stack((row, number), axis=1), axis=0)
    for r, group in pd.Series(found[:, 1]).groupby(found[:, 0]):
        own = hit[first[r]:first[r] + lengths[r]].copy()
        for span in spans[r]:
            own[span["word_start"]:span["word_end"]] = True
        spans[r] = _char_spans(texts[r], own)
        items[r] = sorted(set(items[r]).union(*(phrases.items[i] for i in group)))
    return [pa.array(lengths), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of ``benchmark`` items in each document.

    Returns ``docs`` with three more columns: ``n_words``, ``spans`` (maximal runs of
    words inside an occurrence of a window of ``window`` item words) and ``items`` (ids, as
    sorted strings, of the items with an occurring window). An item with fewer words is one
    window; one without words is ignored. A null text has no words; an item with a null id
    marks words but isn't listed. Repeated rows are handled one by one; columns that have the
    new names are replaced.

    The benchmark is handled in passes of about ``PASS_BYTES`` of text, each broadcast to a
    scan of the documents; a benchmark below that size takes one pass.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = docs
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        phrases = spark.sparkContext.broadcast(Phrases(part.toPandas(), window))

        def scan(block: pa.RecordBatch, first: bool = number == 0, phrases=phrases) -> list[pa.Array]:
            known = ([[] for _ in range(len(block))] if first else block.column(c).to_pylist() for c in ("spans", "items"))
            return _scan(as_bytes(block.column(text_col)), *known, phrases.value)

        found = add_columns(found, text_col, FIELDS, scan)
    return found


def without_spans(text: F.Column, spans: F.Column) -> F.Column:
    """``text`` without the characters of ``spans`` (sorted, disjoint)."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["char_end"]))
    ends = F.concat(F.transform(spans, lambda s: s["char_start"]), F.array(F.char_length(text).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: text.substr((a + 1).cast("int"), (b - a).cast("int")))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(kept, ""))
