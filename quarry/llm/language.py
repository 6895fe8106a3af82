"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, text_blocks
from quarry.session import ship_package

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
# Characters of one text whose n-grams are handled at once.
PIECE = 1 << 20


@dataclass
class LanguageModel:
    """Languages and the log-probability of every n-gram bucket in each (buckets x languages)."""

    languages: list[str]
    priors: np.ndarray
    log_probabilities: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _pieces(text: str) -> Iterator[tuple[np.ndarray, bool]]:
    """Character codes of a text, with other characters than letters as spaces, and whether
    it holds letters. Pieces overlap so that each n-gram lies in exactly one."""
    overlap = max(ORDERS) - 1
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE + overlap].lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        letter = _letters()[codes]
        yield np.where(letter, codes, 32).astype(np.uint64), bool(letter.any())


def _buckets(codes: np.ndarray) -> np.ndarray:
    """Hash bucket of every n-gram of letters; n-grams of spaces alone are left out."""
    found, mixed = [], np.zeros(len(codes), dtype=np.uint64)
    for order in range(1, max(ORDERS) + 1):
        size = max(0, len(codes) - order + 1)
        mixed = (mixed[:size] + codes[order - 1:]) * np.uint64(0x9E3779B97F4A7C15 + 2 * order)
        if order in ORDERS:
            found.append((mixed >> np.uint64(48))[codes[:size] != 32])
    return np.concatenate(found).astype(np.int64)


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       max_docs: int = 50_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn a model from labelled documents.

    At most about ``max_docs`` rows are used: of a larger table, rows whose text falls into an
    equally likely share of all hash values. Tasks count n-grams of their rows; only the
    summed counts, at most one row per language and bucket, reach the driver. Rows with a
    null text or language don't take part; without rows the model knows no language.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    total = rows.count()
    if total > max_docs:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * max_docs / total))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for block in text_blocks(batches, "text"):
            for text, lang in zip(block.column("text").to_pylist(), block.column("lang").to_pylist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS + 1, dtype=np.int64))
                own[BUCKETS] += 1
                for codes, _ in _pieces(text):
                    own[:BUCKETS] += np.bincount(_buckets(codes), minlength=BUCKETS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used, "n": own[used]})

    summed = (rows.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(summed["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[summed["bucket"], np.searchsorted(languages, summed["lang"])] = summed["n"]
    smoothed = counts[:BUCKETS] + smoothing
    return LanguageModel(languages, np.log(counts[BUCKETS] / max(1.0, counts[BUCKETS].sum())),
                         np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def classify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language of a text and its posterior probability."""
    scores, has_letters = model.priors.astype(np.float64), False
    for codes, letters in _pieces(text or ""):
        if letters:
            has_letters = True
            # A text is a sparse vector of bucket counts; its score is that vector times the matrix.
            bucket, n = np.unique(_buckets(codes), return_counts=True)
            scores = scores + n @ model.log_probabilities[bucket].astype(np.float64)
    if not has_letters or not model.languages:
        return UNDETERMINED, 0.0
    best = int(np.argmax(scores))
    return model.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    A null text or one without letters gets ``und`` and score 0. Only the text is looked at,
    and all of it. Columns that have the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(block: pa.RecordBatch) -> list[pa.Array]:
        found = [classify(text, shared.value) for text in block.column(text_col).to_pylist()]
        return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

    return add_columns(docs, text_col, "lang_pred string, score double", predict)
