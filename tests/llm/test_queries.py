"""Columns and types of the training-data queries, and the licence and vector queries against plain versions."""

from __future__ import annotations

import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.metric_tree import largest_inner_products

COLUMNS = {
    "benchmark_contamination": "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean",
    "license_scan": "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    "repeated_strings_removed": "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    "page_main_text": "page_id long, url string, text string, n_chars long",
    "secret_scan": "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    "nearest_embeddings": "query_id long, rank int, vec_id long, score long",
    "simhash_components": "doc_id long, fingerprint string, component_id long",
    "language_predictions": "doc_id long, held_out boolean, lang_pred string, score double",
    "bpe_round_trip": "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    "similar_documents": "doc_id long, n_shingles long, component_id long, kept boolean",
    "documents_per_item": "item_id long, rank int, doc_id long, score long",
    "collocations": "lang string, rank long, phrase string, a long, l long, r long, n long, score long",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns(spark, data_root, name):
    found = getattr(queries, name)(spark, f"{data_root}/sf0.001").schema
    types = {"bigint": "long"}
    assert ", ".join(f"{f.name} {types.get(f.dataType.simpleString(), f.dataType.simpleString())}" for f in found) == COLUMNS[name]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_license_phrases_match_brute_force(spark, data_root, folder):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    expected = []
    for doc_id, text in duckdb.sql(f"SELECT doc_id, text FROM read_parquet('{data_root}/{folder}/documents.parquet')").fetchall():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        expected.append((doc_id, len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
                         ",".join(sorted({label for _, label in found}))))
    rows = queries.license_scan(spark, f"{data_root}/{folder}").drop("labels", "score").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))


def test_large_vectors_take_part(spark):
    rows = [(0, [1.5, -2.0]), (1, [3e6, 1.0]), (2, [0.25, 0.5]), (3, [-4e6, 2e6]), (4, [1.0, 1.0]), (5, [float("inf"), 1.0]), (6, [2e15, 0.0]), (50, [5e6, 7e5])]
    found = largest_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=4)
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in rows if math.isfinite(v[0])}
    expected = []
    for q in (0, 50):
        scores = sorted((-min(sum(a * b for a, b in zip(scaled[q], v)), 2**63 - 1), i) for i, v in scaled.items() if i != q)[:4]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == expected
