"""Phrases whose words occur together far more often than apart.

Tasks count phrases in a trie over word numbers whose leaves are containers of keys and counts. A
first word with many continuations bursts out of the common container into one of its own. When
memory is short the largest containers leave as sorted runs. A first scan merges the runs of all
word pairs by prefix of their hashes and finds those that may be frequent; a second scan counts
the phrases made of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import as_bytes, text_blocks
from quarry.session import checkpoint_dir, ship_package

MOST_WORDS = 3
WORD_BITS = 20  # three word numbers fit a 64-bit key
STRETCH = 1 << 18  # words counted at once
BURST = 1 << 14  # entries that make a first word leave the common container
MOST_ENTRIES = 1 << 22  # counted phrases that a task holds
LEAST_MERGED = 1 << 12  # entries below which a container isn't worth merging
PREFIX_BYTES = 32 << 20  # text whose pairs share a prefix of their hashes
LEAST_PREFIX_BITS = 6
FILTER_BITS = 26  # hash bits that tell which pairs may be frequent

# Pieces end at . , ; : ! ? and line breaks. The byte 0xFF, which no UTF-8 text holds, marks the ends.
END = b"\xff"
_PIECES = bytes(0xFF if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))

ROWS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class WordNumbers(dict):
    """Numbers words as they come; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({END: 0})
        self.words = [END]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


class Container:
    """Keys and their counts, gathered in sorted runs that are merged when they outgrow the rest."""

    def __init__(self) -> None:
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = self.settled = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if len(keys):
            self.runs.append((keys, counts))
            self.size += len(keys)
            if self.size > 2 * self.settled + LEAST_MERGED:
                self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate([run[i] for run in self.runs] or [np.zeros(0, dtype=np.int64)]) for i in (0, 1))
        self.runs = [merged(keys, counts)]
        self.size = self.settled = len(self.runs[0][0])
        return self.runs[0]


class PhraseTrie:
    """Counts phrases of ``size`` words, given as keys made of their word numbers."""

    def __init__(self, size: int):
        self.first_word = (size - 1) * WORD_BITS
        self.common = Container()
        self.burst: dict[int, Container] = {}

    def __len__(self) -> int:
        return self.common.size + sum(c.size for c in self.burst.values())

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        own = np.array(sorted(self.burst), dtype=np.int64)
        starts, ends = np.searchsorted(keys, own << self.first_word), np.searchsorted(keys, own + 1 << self.first_word)
        shared = np.ones(len(keys), dtype=bool)
        for word, start, end in zip(own.tolist(), starts.tolist(), ends.tolist()):
            self.burst[word].add(keys[start:end], counts[start:end])
            shared[start:end] = False
        self.common.add(keys[shared], counts[shared])
        if self.common.settled > 4 * BURST:
            self._split()

    def _split(self) -> None:
        """Give first words with ``BURST`` entries in the common container one of their own."""
        keys, counts = self.common.merge()
        words, starts, entries = np.unique(keys >> self.first_word, return_index=True, return_counts=True)
        shared = np.ones(len(keys), dtype=bool)
        for i in np.flatnonzero(entries >= BURST).tolist():
            part = slice(starts[i], starts[i] + entries[i])
            self.burst[int(words[i])] = Container()
            self.burst[int(words[i])].add(keys[part], counts[part])
            shared[part] = False
        if not shared.all():
            self.common = Container()
            self.common.add(keys[shared], counts[shared])

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest containers, as sorted runs, until at most ``keep`` entries are left."""
        left = len(self)
        for word in sorted(self.burst, key=lambda w: -self.burst[w].size):
            if left <= keep:
                return
            container = self.burst.pop(word)
            left -= container.size
            yield container.merge()
        if left > keep:
            container, self.common = self.common, Container()
            yield container.merge()


class PhraseCounter:
    """Counts the phrases of one language."""

    def __init__(self, lang: str, sizes: Sequence[int]):
        self.lang, self.sizes = lang, sizes
        self.seed = xxhash.xxh64_intdigest(lang)
        self.reset()

    def reset(self) -> None:
        self.numbers = WordNumbers()
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.tries = {size: PhraseTrie(size) for size in self.sizes}

    def __len__(self) -> int:
        return sum(map(len, self.tries.values()))

    def add(self, texts: list[bytes], frequent: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Count the phrases of ``texts``; with ``frequent``, only those whose pairs are all in that table.

        Yields all counts when the words can't be numbered any more.
        """
        words = END.join(texts).translate(_PIECES).replace(END, b" \xff ").split()
        for start in range(0, len(words), STRETCH):
            part = words[start:start + STRETCH + MOST_WORDS - 1]  # phrases begin in the stretch and may end after it
            if len(self.numbers.words) + len(part) > 1 << WORD_BITS:
                yield from self.spill(0)
                self.reset()
            at = np.fromiter(map(self.numbers.__getitem__, part), dtype=np.int64, count=len(part))
            pairs = at[:-1] << WORD_BITS | at[1:]
            whole = (at[:-1] > 0) & (at[1:] > 0)
            if frequent is not None:
                places = self.pair_hashes(pairs[whole]) >> np.uint64(64 - FILTER_BITS)
                whole[whole] = (frequent[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            for size, trie in self.tries.items():
                if size == 1:
                    keys, counts = at, at > 0
                elif size == 2:
                    keys, counts = pairs, whole
                else:
                    keys, counts = pairs[:-1] << WORD_BITS | at[2:], whole[:-1] & whole[1:]
                trie.add(keys[:STRETCH][counts[:STRETCH]])

    def pair_hashes(self, pairs: np.ndarray) -> np.ndarray:
        """Hashes of word pairs, which don't depend on the numbers of the words."""
        new = self.numbers.words[len(self.hashes):]
        if new:
            own = np.fromiter((xxhash.xxh64_intdigest(w, self.seed) for w in new), dtype=np.uint64, count=len(new))
            self.hashes = np.concatenate((self.hashes, own))
        mixed = (self.hashes[pairs >> WORD_BITS] * np.uint64(0x9E3779B97F4A7C15)) ^ self.hashes[pairs & (1 << WORD_BITS) - 1]
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ mixed >> np.uint64(32)

    def phrases(self, keys: list[int], size: int) -> list[bytes]:
        words, low = self.numbers.words, (1 << WORD_BITS) - 1
        if size == 1:
            return [words[k] for k in keys]
        if size == 2:
            return [b"%b %b" % (words[k >> WORD_BITS], words[k & low]) for k in keys]
        return [b"%b %b %b" % (words[k >> 2 * WORD_BITS], words[k >> WORD_BITS & low], words[k & low]) for k in keys]

    def spill(self, keep: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for size, trie in self.tries.items():
            for keys, counts in trie.spill(keep):
                yield size, keys, counts


def _count(batches: Iterator[pa.RecordBatch], sizes: Sequence[int], frequent: np.ndarray | None,
           write: Callable[[PhraseCounter, int, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Count the phrases of the rows ``lang, text`` and ``write`` every run that leaves a counter."""
    counters: dict[str, PhraseCounter] = {}
    for block in text_blocks(batches, "text", 1 << 20):
        texts = as_bytes(block.column("text"))
        langs = np.array(block.column("lang").to_pylist(), dtype=object)
        for lang in set(langs.tolist()):
            counter = counters.setdefault(lang, PhraseCounter(lang, sizes))
            for run in counter.add([texts[i] for i in np.flatnonzero(langs == lang)], frequent):
                yield from write(counter, *run)
        crowded = sum(len(c.numbers) for c in counters.values()) > 1 << WORD_BITS
        if crowded or sum(map(len, counters.values())) > MOST_ENTRIES:
            for counter in counters.values():
                for run in counter.spill(0 if crowded else len(counter) // 4):
                    yield from write(counter, *run)
                if crowded:
                    counter.reset()
    for counter in counters.values():
        for run in counter.spill(0):
            yield from write(counter, *run)


def frequent_pairs(docs: DataFrame, least_count: int) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` bits, in which the hashes of all frequent word pairs are set.

    Other pairs may share a bit with one of them. The table has the same size for any input.
    Runs hold the 32 hash bits after the prefix, enough to tell apart nearly all pairs of one prefix.
    """
    # The more text, the more prefixes, so that the pairs of each fit one task.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    prefix_bits = min(max(LEAST_PREFIX_BITS, (size // PREFIX_BYTES).bit_length()), FILTER_BITS - 3)

    count_type = np.min_scalar_type(least_count)

    def write(counter: PhraseCounter, _: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, counts = merged(counter.pair_hashes(keys), counts)
        prefixes, starts = np.unique(hashes >> np.uint64(64 - prefix_bits), return_index=True)
        ends = [*starts[1:], len(hashes)]
        hashes = (hashes << np.uint64(prefix_bits) >> np.uint64(32)).astype("<u4")
        counts = np.minimum(counts, least_count).astype(count_type)  # it only matters whether they add up to that
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefixes.astype(np.int64)), pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], names=["prefix", "hashes", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the runs of each prefix, which come one after the other, and give its part of the table."""
        prefix, held = None, Container()

        def part() -> pa.RecordBatch:
            hashes, counts = held.merge()
            bits = np.zeros(1 << FILTER_BITS - prefix_bits, dtype=np.uint8)
            bits[hashes[counts >= least_count] >> 32 - FILTER_BITS + prefix_bits] = 1
            return pa.RecordBatch.from_arrays(
                [pa.array([prefix], pa.int64()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], names=["prefix", "bits"])

        for batch in batches:
            for own, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if own != prefix and held.size:
                    yield part()
                    held = Container()
                prefix = own
                held.add(np.frombuffer(hashes, dtype="<u4").astype(np.int64), np.frombuffer(counts, dtype=count_type).astype(np.int64))
        if held.size:
            yield part()

    runs = docs.select("lang", "text").mapInArrow(lambda b: _count(b, [2], None, write), "prefix long, hashes binary, counts binary")
    parts = runs.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(merge, "prefix long, bits binary")
    table = np.zeros((1 << prefix_bits, 1 << FILTER_BITS - prefix_bits - 3), dtype=np.uint8)
    for prefix, bits in parts.collect():
        table[prefix] = np.frombuffer(bits, dtype=np.uint8)
    return table.ravel()


def count_phrases(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lang, size, phrase, n`` for all words, and for the phrases whose pairs are all in the table ``frequent``.

    The row of the empty phrase, of size 0, holds the number of words of a language.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    def write(counter: PhraseCounter, size: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if size == 1:
            yield pa.RecordBatch.from_pylist([{"lang": counter.lang, "phrase": "", "n": int(counts.sum())}], schema=ROWS)
        for start in range(0, len(keys), 1 << 16):
            part = counter.phrases(keys[start:start + (1 << 16)].tolist(), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([counter.lang] * len(part), pa.string()),
                 pa.array(part, pa.binary()).cast(pa.string()), pa.array(counts[start:start + len(part)], pa.int64())], schema=ROWS)

    runs = docs.select("lang", "text").mapInArrow(lambda b: _count(b, [1, 2, MOST_WORDS], table.value, write),
                                                  "lang string, phrase string, n long")
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("size", size)


def find_collocations(docs: DataFrame, least_count: int = 10, top: int = 2000, contained_percent: int = 50,
                      lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The strongest phrases of two and three words in each language.

    Words stand between blanks and tabs, phrases don't cross line breaks or ``.,;:!?``, and A-Z are
    lower-cased. A phrase that occurs ``a`` times scores ``floor(1e6 * a * a / (l * r))``, where ``l``
    and ``r`` count the two parts of its weakest cut. Phrases that mostly (``contained_percent``)
    occur inside a longer one are dropped. Returns ``lang, rank, phrase, a, l, r, n, score``, with
    ``n`` the language's number of words. Null languages are ``und``; null texts have no words;
    repeated rows count each time; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    # The parts of a frequent phrase are frequent too, so rare words and phrases needn't be written.
    counted = (count_phrases(docs, frequent_pairs(docs, least_count))
               .where((F.col("size") == 0) | (F.col("n") >= least_count)).checkpoint())
    n_words = counted.where("size = 0").select("lang", F.col("n").alias("n_words"))
    counts = counted.where("size > 0")

    def words(first: int | F.Column, length: int | F.Column) -> F.Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")

    longer = (counts.where(F.col("size") == MOST_WORDS)
              .select("lang", "n", F.explode(F.array(words(1, 2), words(2, 2))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    kept = (counts.where("size > 1").join(longer, ["lang", "phrase"], "left")
            .where(F.col("inside").isNull() | (100 * F.col("inside") < contained_percent * F.col("n"))))
    cuts = (kept.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumns({"left": words(1, F.col("cut")), "right": words(F.col("cut") + 1, F.col("size") - F.col("cut"))}))
    parts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
             .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    weakest = (parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
               .select("lang", "phrase", "a", "weakest.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(n_words, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
