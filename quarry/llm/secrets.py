"""Secret scan: credentials by pattern, and random-looking strings by windowed entropy."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns

# Pattern, group holding the secret itself, and its least length. Letters of the names in
# "assign" may have either case.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Character classes, tried in order: what a string of the class looks like, and the entropy
# in bits per character from which a window counts as random (20 characters reach 4.32).
CLASSES = {
    "random_hex": (re.compile(r"[0-9a-fA-F]+"), 3.0),
    "random_base64": (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
}
# Letters that read as words: of one case, or capitals that each begin two letters or a short word.
_SHORT_WORDS = "As|At|By|Do|Go|Id|If|In|Is|It|My|No|Of|On|Or|To|Up"
_WORDS = rf"[a-z]*+(?:[A-Z]++[a-z]{{2,}}+|{_SHORT_WORDS})*+[A-Z]*+"
# A part of a harmless compound name: a number, up to three characters of any kind, or words with a
# few digits before or after them. Digits scattered among letters are a sign of a random string.
_PART = rf"(?:[0-9]+|[a-z0-9]{{1,3}}|[A-Z0-9]{{1,3}}|(?![A-Za-z0-9]{{16}})(?:[0-9]{{1,2}}{_WORDS}|{_WORDS}[0-9]{{0,4}}))(?![A-Za-z0-9])"
# Groups of equal length in capitals and digits are how product keys are written.
_KEY_GROUPS = "|".join(rf"[A-Z0-9]{{{n}}}(?:-[A-Z0-9]{{{n}}}){{2,}}" for n in range(4, 9))
# Candidates that look random to the entropy test but aren't secrets. Random strings often have
# separators and short parts too, so the parts must look like words or numbers.
ALLOWED = re.compile(
    rf"(?:{_WORDS}[+/_=-]++)*+{_WORDS}"  # without digits: long words, identifiers, rulers
    r"|[^A-Za-z]*"  # without letters: numbers, dates
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    rf"|(?!(?:{_KEY_GROUPS})\Z){_PART}(?:[/_=-]+{_PART})+"  # paths and compound names
    r"|.*(0123456789|abcdefghij|ABCDEFGHIJ|EXAMPLE|example).*")  # alphabets, documented examples

_WEIGHT = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def random_windows(text: str, least_bits: float) -> list[tuple[int, int]]:
    """Maximal runs covered by windows whose Shannon entropy is at least ``least_bits``.

    Moving the window by one character changes two counts, so the entropy is updated, not
    computed anew.
    """
    counts: dict[str, int] = {}
    spans: list[tuple[int, int]] = []
    weight = 0.0
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        weight += _WEIGHT[n + 1] - _WEIGHT[n] if n < WINDOW else 0.0
        if end < WINDOW:
            continue
        if math.log2(WINDOW) - weight / WINDOW >= least_bits:
            if spans and spans[-1][1] >= end - WINDOW:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - WINDOW, end))
        gone = text[end - WINDOW]
        n = counts[gone]
        counts[gone] = n - 1
        weight += _WEIGHT[n - 1] - _WEIGHT[n]
    return spans


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start, then kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    known = sorted((start, end) for start, _, end, _ in found)
    for m in CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(m[0]):
            continue
        order, (kind, (_, bits)) = next(
            (i, item) for i, item in enumerate(CLASSES.items()) if item[1][0].fullmatch(m[0]))
        for start, end in random_windows(m[0], bits):
            start, end = m.start() + start, m.start() + end
            if not any(a <= start and end <= b for a, b in known):
                found.append((start, len(PATTERNS) + order, end, kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start and end of the secrets in each text.

    Kinds ``assign`` (a value given to a password, token or key), ``access`` (access key ids)
    and ``hex`` come from patterns. ``random_hex`` and ``random_base64`` come from the entropy
    of sliding windows over long strings, unless the string is on the allow-list or lies in a
    span found by pattern. Positions count characters, ends are exclusive. A null text has no
    spans; a column that is called ``spans`` already is replaced.
    """
    def scan(block: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text or "")]
                          for text in block.column(text_col).to_pylist()], SPANS)]

    return add_columns(docs, text_col, "spans array<struct<kind:string,start:long,end:long>>", scan)


def redacted(text: F.Column, spans: F.Column, mask: str = "<secret>") -> F.Column:
    """``text`` with every maximal stretch of overlapping ``spans`` replaced by ``mask``."""
    # Spans are sorted by start; ``at`` is the end of the text copied or masked so far.
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def add(state: F.Column, span: F.Column) -> F.Column:
        gap = text.substr((state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        apart = (span["start"] >= state["at"]) & (span["end"] > span["start"])
        return F.struct(F.when(apart, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, start, add, lambda s: F.concat(
        s["out"], text.substr((s["at"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(rest)
