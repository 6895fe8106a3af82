"""SimHash near-duplicates: fingerprints that meet at the codewords of a covering code.

The Hamming code of length 63 has covering radius 1: every 63-bit value lies within one bit
of a codeword (an anchor). Two fingerprints that differ in at most 2 bits have a value within
one bit of both, so both lie within 2 bits (radius 1 plus half the distance) of that value's
anchor. Copying each fingerprint to its at most 32 anchors within 2 bits therefore brings
every linked pair together, and no anchor can gather more than 4,034 different fingerprints,
however large the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import as_bytes, text_blocks
from quarry.llm.components import connected_components, spanning_links
from quarry.session import checkpoint_dir, ship_package

SEED = 42
MAX_DISTANCE = 2
# Shingle hashes whose bits are counted at once.
PIECE = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits; a bit is 1 if it is set in over half of the hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=total)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, PIECE):
        bits = np.unpackbits(hashes[start:start + PIECE].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def simhash(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (a signed 64-bit integer) of every row.

    Words are separated by ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            values = np.array([fingerprint(t, shingle_words) for t in as_bytes(block.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(values.view(np.int64))], names=["id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, "id long, fingerprint long"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _anchor_masks() -> list[list[int]]:
    """For each syndrome, the bits to flip to reach every codeword within 2 bits.

    Bits 1 to 63 carry their own number as parity column, so the syndrome of a value is the
    exclusive or of the numbers of its set bits. Bit 0 isn't part of the code.
    """
    masks = [[0]]
    for s in range(1, 64):
        pairs = [1 << i | 1 << (i ^ s) for i in range(1, 64) if i < i ^ s and i != s]
        masks.append([_signed(m) for m in [1 << s, *pairs]])
    return masks


def anchors(value: F.Column) -> F.Column:
    """The codewords within 2 bits of a fingerprint."""
    parities = []
    for j in range(6):
        checked = sum(1 << i for i in range(1, 64) if i >> j & 1)
        parities.append(F.shiftleft(F.bit_count(value.bitwiseAND(F.lit(_signed(checked)))) % 2, j))
    syndrome = sum(parities[1:], parities[0])
    flips = F.element_at(F.lit(_anchor_masks()), (syndrome + 1).cast("int"))
    code_bits = value.bitwiseAND(F.lit(-2))
    return F.transform(flips, lambda m: code_bits.bitwiseXOR(m))


def _links_per_anchor(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each anchor; links that only close a circle are left out."""
    for batch in batches:
        members = batch.column("members")
        values = members.flatten().to_numpy().view(np.uint64)
        anchor = np.repeat(np.arange(len(members)), np.diff(members.offsets.to_numpy()))
        near = [np.zeros((2, 0), dtype=np.int64)]
        first = np.arange(len(values) - 1)
        for lag in range(1, len(values)):
            first = first[first + lag < len(values)]
            first = first[anchor[first] == anchor[first + lag]]
            if not first.size:
                break
            close = first[np.bitwise_count(values[first] ^ values[first + lag]) <= max_distance]
            near.append(values[np.stack((close, close + lag))].view(np.int64))
            if sum(x.shape[1] for x in near) > 1 << 20:
                near = [np.stack(spanning_links(*np.concatenate(near, axis=1)))]
        a, b = spanning_links(*np.concatenate(near, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows whose fingerprints are linked by steps of at most ``max_distance`` (0 to 2) bits.

    Returns one row per input row: ``id``, ``fingerprint`` and ``component``, the smallest id
    of the group. Rows with equal fingerprints are in one group, those without words too.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")
    checkpoint_dir(docs.sparkSession)
    hashed = simhash(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    gathered = (distinct.select("fingerprint", F.explode(anchors(F.col("fingerprint"))).alias("anchor"))
                .groupBy("anchor").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1))
    links = gathered.select("members").mapInArrow(lambda b: _links_per_anchor(b, max_distance), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("group").agg(F.min("first_id").alias("component"))
    component = labelled.select("fingerprint", "group").join(smallest, "group").select("fingerprint", "component")
    return hashed.join(component, "fingerprint").select("id", "fingerprint", "component")
