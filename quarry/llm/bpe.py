"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Distinct pre-tokens are resolved in two tiers: a minimal perfect hash finds those that are
vocabulary entries themselves; the others are merged from single bytes with a heap.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from quarry.llm.batches import add_columns, ranges

# Contractions, then words, numbers and other signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens whose ids a worker remembers, in each of two generations.
REMEMBERED = 150_000
# Tokens decoded at once, which bounds the memory for the places of their bytes.
DECODED = 1 << 16


class PerfectHash:
    """Maps ``n`` different byte strings to the numbers 0 to n - 1 without collisions.

    Keys fall into small buckets; each bucket stores the displacement that sends all its keys
    to free places. Buckets are placed from the largest to the smallest.
    """

    PER_BUCKET = 3
    TRIES = 64

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.n_buckets = self.size // self.PER_BUCKET + 1
        self.displacement = np.zeros(self.n_buckets, dtype=np.uint64)
        hashes = self._hashes(keys)
        bucket = (hashes % np.uint64(self.n_buckets)).astype(np.int64)
        counts = np.bincount(bucket, minlength=self.n_buckets)
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(counts)[:-1])
        taken = np.zeros(self.size, dtype=bool)
        for b in np.argsort(-counts, kind="stable"):
            own = hashes[members[b]]
            first = 0
            while len(own):
                tries = np.arange(first, first + self.TRIES, dtype=np.uint64)
                places = np.sort(self._place(own[None, :], tries[:, None]), axis=1)
                good = ~taken[places].any(axis=1) & (np.diff(places, axis=1) != 0).all(axis=1)
                if good.any():
                    self.displacement[b] = tries[good.argmax()]
                    taken[places[good.argmax()]] = True
                    break
                first += self.TRIES

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, keys), dtype=np.uint64, count=len(keys))

    def _place(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (displacement * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(self.size)).astype(np.int64)

    def __call__(self, keys: list[bytes]) -> np.ndarray:
        """The place of each key; a string that isn't a key gets the place of some key."""
        hashes = self._hashes(keys)
        return self._place(hashes, self.displacement[hashes % np.uint64(self.n_buckets)])


class Vocabulary:
    """Byte strings and their ranks, which are also the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        keys = list(ranks)
        self.place = PerfectHash(keys)
        self.key_at = [b""] * len(keys)
        for key, at in zip(keys, self.place(keys)):
            self.key_at[at] = key
        self.rank_at = np.array([ranks[k] for k in self.key_at], dtype=np.int64)
        by_rank = [b""] * (max(ranks.values()) + 1)
        for key, rank in ranks.items():
            by_rank[rank] = key
        self.bytes = np.frombuffer(b"".join(by_rank), dtype=np.uint8)
        self.lengths = np.array([len(k) for k in by_rank], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Ranks of all pairs of single bytes, where merging begins.
        self.byte_pairs = [ranks.get(bytes((a, b))) for a in range(256) for b in range(256)]
        # Token ids as bytes of 32-bit integers, which join faster than tuples.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read lines of a base64 byte string and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(key): int(rank) for key, rank in map(bytes.split, lines)})

    def resolve(self, pieces: list[str]) -> dict[str, bytes]:
        """A dictionary with the token ids of all given pre-tokens, and maybe others.

        What was needed lately is remembered: when the recent generation is full it becomes the
        older one, from which entries come back when they are needed again.
        """
        if missing := set(pieces).difference(self.recent):
            if len(self.recent) > REMEMBERED:
                self.older, self.recent = self.recent, {}
                missing = set(pieces)
            self.recent.update((p, self.older[p]) for p in missing if p in self.older)
            new = list(missing.difference(self.recent))
            self.recent.update(zip(new, self.encode_pieces([p.encode() for p in new])))
        return self.recent

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, as the bytes of little-endian 32-bit integers."""
        places = self.place(pieces)
        return [rank.to_bytes(4, "little") if self.key_at[at] == piece else self.merge(piece)
                for piece, at, rank in zip(pieces, places.tolist(), self.rank_at[places].tolist())]

    def merge(self, piece: bytes) -> bytes:
        """Join the neighbouring parts of lowest rank, leftmost first, as long as any join exists."""
        n, rank_of = len(piece), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # A pair of parts is one integer made of its rank, start and end, which sorts by rank, then start.
        width = n.bit_length()
        mask = (1 << width) - 1
        byte_pairs = self.byte_pairs
        heap = [(rank << width | i) << width | i + 2 for i, (a, b) in enumerate(zip(piece, piece[1:]))
                if (rank := byte_pairs[a << 8 | b]) is not None]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            start, end = pair >> width & mask, pair & mask
            middle = after[start]
            if not start < middle < n or after[middle] != end:
                continue  # one of the two parts has been joined otherwise
            after[start], after[middle] = end, -1
            if end < n:
                before[end] = start
                further = after[end]
                if (rank := rank_of(piece[start:further])) is not None:
                    heappush(heap, (rank << width | start) << width | further)
            if start and (rank := rank_of(piece[(left := before[start]):end])) is not None:
                heappush(heap, (rank << width | left) << width | end)
        ids, start = [], 0
        while start < n:
            end = after[start]
            ids.append(rank_of(piece[start:end]).to_bytes(4, "little"))
            start = end
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and the length of each."""
        lengths = self.lengths[ids]
        pieces = [self.bytes[ranges(self.starts[ids[i:i + DECODED]], lengths[i:i + DECODED])] for i in range(0, len(ids), DECODED)]
        return np.concatenate(pieces or [self.bytes[:0]]), lengths

    def decode_lists(self, tokens: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        data, lengths = self.decode(tokens.flatten().to_numpy())
        offsets = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
        ends = np.concatenate(([0], np.cumsum(lengths)))[offsets].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def load_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Vocabulary:
    """The vocabulary file ``name`` of ``folder``, by default the folder in TOKENIZER_DIR."""
    return Vocabulary.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                 pattern: str = SPLIT_PATTERN, with_decoded: bool = False) -> DataFrame:
    """``docs`` with ``tokens`` (array of token ids) in place of the text; a null or empty text
    has none. ``with_decoded`` adds ``decoded``, the bytes that these ids stand for.

    Special tokens aren't recognised: their names are ordinary text. A column that is called
    ``tokens`` already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(block: pa.RecordBatch) -> list[pa.Array]:
        split = regex.compile(pattern).findall
        ids, ends = [], [0]
        for text in block.column(text_col).to_pylist():
            pieces = split(text or "")
            known = shared.value.resolve(pieces)
            ids.append(np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype="<i4"))
            ends.append(ends[-1] + len(ids[-1]))
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        return [tokens, shared.value.decode_lists(tokens)] if with_decoded else [tokens]

    fields = "tokens array<int>" + ", decoded binary" * with_decoded
    return add_columns(docs, text_col, fields, encode, drop=[text_col])


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``tokens`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    return add_columns(encoded, "tokens", "decoded binary", lambda block: [shared.value.decode_lists(block.column("tokens"))])
