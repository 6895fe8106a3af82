"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_texts, load_vocabulary
from quarry.llm.collocations import find_collocations
from quarry.llm.decontamination import find_benchmark_passages
from quarry.llm.html_text import extract_main_text
from quarry.llm.language import fit_language_model, predict_language
from quarry.llm.licenses import find_licenses
from quarry.llm.metric_tree import largest_inner_products
from quarry.llm.minhash import similar_texts
from quarry.llm.ranking import rank_documents
from quarry.llm.repeats import remove_repeats
from quarry.llm.secrets import PATTERNS, find_secrets
from quarry.llm.simhash import near_duplicates
from quarry.sources.tables import read_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items they come from."""
    found = find_benchmark_passages(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["word_end"] - s["word_start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets found by pattern and by entropy, with their places."""
    found = find_secrets(_texts(spark, data_dir))

    def places(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts,
                        F.sha2(places(of_kind(*PATTERNS)).cast("binary"), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def _held_out(id_col: str) -> F.Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw a quarter of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~_held_out("doc_id")))
    return predict_language(_texts(spark, data_dir), model).select(
        "doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = load_vocabulary()
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return encode_texts(_texts(spark, data_dir), vocabulary, with_decoded=True).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of licence phrases, and the labels of all licence wording."""
    places = F.col("places")
    phrases = F.filter(places, lambda p: p["exact"])

    def labels(found: F.Column) -> F.Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")

    return find_licenses(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda p: p["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["covered"])), F.lit(0.0)).alias("score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return largest_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left without strings that recur in the corpus."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles; the first of each group is kept."""
    return similar_texts(read_table(spark, data_dir, "documents"), shingle_words=4, least_percent=80).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10).select(
        F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return find_collocations(read_table(spark, data_dir, "documents"), least_count=10, top=2000)
