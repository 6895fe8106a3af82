"""From raw documents to token ids: the stages that prepare a training corpus.

``run`` applies the stages in order. Each result is written as Parquet and read again, so a
lost executor never makes earlier stages run anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_texts, load_vocabulary
from quarry.llm.decontamination import find_benchmark_passages, without_spans
from quarry.llm.language import UNDETERMINED, fit_language_model, predict_language
from quarry.llm.secrets import find_secrets, redacted
from quarry.llm.simhash import near_duplicates
from quarry.session import output_dir
from quarry.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``text`` beside a struct of the other columns, whose names then can't clash with new ones."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")


def _unpacked(packed: DataFrame, columns: list[str], text: F.Column | None = None) -> DataFrame:
    """The original columns, with ``text`` as the new text and its length in ``n_chars``."""
    values = {c: F.col("row")[c] for c in columns if c != "text"} | {"text": F.col("text")}
    if text is not None:
        values["text"] = text
        if "n_chars" in values:
            values["n_chars"] = F.when(F.col("text") == text, values["n_chars"]).otherwise(F.char_length(text))
    return packed.select(*(values[c].alias(c) for c in columns))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a determinable language; those without text or letters go.

    The model learns from the labelled documents of the same table.
    """
    found = predict_language(_packed(docs), fit_language_model(docs))
    # A table without any label gives no model, and then no reason to reject a document.
    rejected = (F.col("lang_pred") == UNDETERMINED) & ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return _unpacked(found.where(~rejected), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by a key of their own, so ids may be missing or repeated. The keys are
    written first, because they would differ if the rows were computed again.
    """
    folder = f"{output_dir(spark)}/keyed-{uuid.uuid4().hex}"
    _packed(docs).withColumn("key", F.monotonically_increasing_id()).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    groups = near_duplicates(keyed, shingle_words=3, max_distance=2, id_col="key").select(F.col("id").alias("key"), "component")
    doc_id = F.col("row")["doc_id"]
    order = keyed.select("key", F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "key").alias("order"))
    first = groups.join(order, "key").groupBy("component").agg(F.min("order")["key"].alias("key")).select("key")
    return _unpacked(keyed.join(first, "key", "left_semi"), docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items; other text stays.

    A document that consists of such passages alone goes.
    """
    found = find_benchmark_passages(_packed(docs), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["word_end"] - s["word_start"])
    return _unpacked(found.where((hit == 0) | (hit < F.col("n_words"))), docs.columns,
                     without_spans(F.col("text"), F.col("spans")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    return _unpacked(find_secrets(_packed(docs)), docs.columns, redacted(F.col("text"), F.col("spans")))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``tokens``, their number, and whether they decode to the text they came from."""
    vocabulary = load_vocabulary()
    keyed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"), "text")
    return encode_texts(keyed, vocabulary, with_decoded=True).select(
        "doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("digest")).alias("exact"))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("secret_masking", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = f"{output_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
