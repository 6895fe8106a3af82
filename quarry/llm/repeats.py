"""Exact removal of long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is looked for only where it can recur. Every start position
belongs to the anchor of its string: the leftmost of the string's ``GRAM``-byte pieces with the
least hash. Equal strings have equal anchors, so four steps suffice:

1. Tasks list the anchors of their texts; anchors that occur once in the corpus are done with,
   and so are starts around which the whole neighbourhood is repeated.
2. The text around the remaining anchors moves to shards, equal anchors to one shard.
3. Each shard sorts its suffixes (Larsson-Sadakane) and measures common prefixes (Kasai).
4. An anchor found in very many different neighbourhoods is spread over many tasks instead:
   they send sorted string fingerprints, which are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, as_bytes, ranges, text_blocks
from quarry.llm.suffixes import suffix_array
from quarry.session import ship_package

LENGTH = 200
GRAM = 50  # LENGTH is GRAM times a power of two, as doubling needs
SPREAD_FROM = 16  # different neighbourhoods of an anchor in one block that make it frequent
CHUNK = 2 << 20  # bytes or fingerprints that a shard compares at once

# What is known of an anchor's start positions.
REPEATED, COMPARE, FREQUENT, SETTLED = 1, 2, 4, 8

ANCHOR = np.dtype([("hash", "u8"), ("doc", "i8"), ("around", "u8"), ("first", "u4"), ("count", "u1"), ("state", "u1")])
STRING = np.dtype([("hash", "u8"), ("doc", "i8"), ("at", "u4")])


def _mix(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    widths, width = {1: _mix(data.astype(np.uint64) + np.uint64(1))}, 1
    while width * 2 <= GRAM:
        widths[width * 2] = _mix(widths[width][:-width], widths[width][width:])
        width *= 2
    whole, done = widths[width], width
    while done < GRAM:
        width = 1 << (GRAM - done).bit_length() - 1
        part = widths[width][done:]
        whole = _mix(whole[:len(part)], part[:len(whole)])
        done += width
    return whole


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchors(text: bytes, doc: int, state: int = 0) -> np.ndarray:
    """The anchors of a text, with the run of start positions that belongs to each."""
    if len(text) < LENGTH:
        return np.zeros(0, dtype=ANCHOR)
    hashes = gram_hashes(np.frombuffer(text, dtype=np.uint8))
    ordered = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    least = _least(ordered, LENGTH - GRAM + 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    found = np.empty(len(first), dtype=ANCHOR)
    found["hash"] = hashes[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    found["doc"], found["first"], found["state"] = doc, first, state
    found["count"] = np.diff(np.append(first, len(least)))
    found["around"] = [xxhash.xxh3_64_intdigest(text[a:a + n + LENGTH - 1])
                       for a, n in zip(first.tolist(), found["count"].tolist())]
    return found


def _by_anchor(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors in order, whether each is the first of its neighbourhood, that neighbourhood's
    number within the anchor, how often it occurs, and the anchor's group number."""
    found = found[np.lexsort((found["around"], found["hash"]))]
    new = np.concatenate(([True], found["hash"][1:] != found["hash"][:-1]))
    leads = new | np.concatenate(([True], found["around"][1:] != found["around"][:-1]))
    group, place = np.cumsum(new) - 1, np.cumsum(leads) - 1
    return found, leads, place - place[new][group], np.bincount(place)[place], group


def _settle_block(found: np.ndarray) -> np.ndarray:
    """Mark what one block of texts tells, so that at most ``SPREAD_FROM`` anchors of a kind
    leave it undecided, whatever the number of copies."""
    found, leads, number, copies, group = _by_anchor(found)
    kinds = np.maximum.reduceat(number, np.flatnonzero(np.diff(group, prepend=-1))) + 1
    found["state"] |= np.where(copies > 1, REPEATED, 0).astype(np.uint8)
    found["state"] |= np.where(leads & (kinds[group] > SPREAD_FROM), FREQUENT | COMPARE, 0).astype(np.uint8)
    found["state"] |= np.where(~leads | (number >= SPREAD_FROM), SETTLED, 0).astype(np.uint8)
    return found


def _decide(found: np.ndarray) -> np.ndarray:
    """The anchors that recur: wholly repeated, or to be compared."""
    settled, found = found[found["state"] & SETTLED > 0], found[found["state"] & SETTLED == 0]
    if len(found):
        found, leads, number, copies, group = _by_anchor(found)
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        kinds = np.maximum.reduceat(number, heads) + 1
        frequent = np.bitwise_or.reduceat(found["state"], heads)[group] & FREQUENT
        state = (found["state"] & REPEATED) | np.where(copies > 1, REPEATED, 0)
        state |= np.where(leads & ((kinds[group] > 1) | (frequent > 0)), COMPARE | frequent, 0)
        found["state"] = state
    found = np.concatenate((settled, found))
    return found[found["state"] & (REPEATED | COMPARE) > 0]


def _runs(doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Maximal byte ranges covered by the strings that start at the given places."""
    order = np.lexsort((start, doc))
    doc, start = doc[order].astype(np.int64), start[order].astype(np.int64)
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH)))[:len(doc)]
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.zeros(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new]), pa.array(start[last] + LENGTH)],
                                      names=["doc", "start", "end"])


def common_prefixes(data: np.ndarray, at: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    """Common prefix length, up to ``most``, of the suffixes ``at[i]`` and ``other[i]`` (Kasai).

    ``at`` ascends. Where both positions move on by one, the prefix is one shorter; only the
    first pair of such a run is compared.
    """
    new = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(other) != 1)))[:len(at)]
    heads = np.flatnonzero(new)
    length = np.zeros(len(heads), dtype=np.int64)
    open_, step = np.arange(len(heads)), 16
    while open_.size:
        a, b = at[heads[open_]] + length[open_], other[heads[open_]] + length[open_]
        reach = np.arange(step)
        inside = np.maximum(a, b)[:, None] + reach < len(data)
        same = inside & (data[np.minimum(a[:, None] + reach, len(data) - 1)] == data[np.minimum(b[:, None] + reach, len(data) - 1)])
        equal = np.where(same.all(axis=1), step, np.argmin(same, axis=1))
        length[open_] += equal
        open_ = open_[(equal == step) & (length[open_] < most)]
    run = np.cumsum(new) - 1
    return length[run] - (np.arange(len(at)) - heads[run])


def repeated_starts(data: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """Which of the ``starts`` begin a string of ``LENGTH`` bytes that another of them begins too."""
    names = np.zeros(len(data), dtype=np.uint64)
    hashes = gram_hashes(data)
    names[:len(hashes)] = hashes  # groups equal pieces; their order doesn't matter here
    _, group = suffix_array(names, covered=GRAM, depth=LENGTH)
    order = np.lexsort((starts, group[starts]))
    tied = np.flatnonzero(np.diff(group[starts[order]]) == 0)
    a, b = order[tied + 1], order[tied]
    by = np.argsort(starts[a])
    a, b = a[by], b[by]
    equal = common_prefixes(data, starts[a], starts[b], most) >= LENGTH
    found = np.zeros(len(starts), dtype=bool)
    found[a[equal]] = found[b[equal]] = True
    return found


def _compare(doc: np.ndarray, first: np.ndarray, count: np.ndarray, data: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges among whole groups of rows written by ``_cut``."""
    text = np.flatnonzero(count > 0)
    if text.size:
        joined = np.frombuffer(b"".join(data[i] for i in text), dtype=np.uint8)
        lengths = count[text] + LENGTH - 1
        begin = np.cumsum(lengths) - lengths
        starts = ranges(begin, count[text])
        found = repeated_starts(joined, starts, int(lengths.max()))
        yield _runs(np.repeat(doc[text], count[text])[found], ranges(first[text], count[text])[found])
    if strings := [data[i] for i in np.flatnonzero(count == 0)]:
        merged = np.frombuffer(b"".join(strings), dtype=STRING)
        ordered = np.sort(merged["hash"])
        copies = np.searchsorted(ordered, merged["hash"], "right") - np.searchsorted(ordered, merged["hash"], "left")
        yield _runs(merged["doc"][copies > 1], merged["at"][copies > 1])
    if settled := [data[i] for i in np.flatnonzero(count < 0)]:
        merged = np.frombuffer(b"".join(settled), dtype=STRING)
        yield _runs(merged["doc"], merged["at"])


def _cut(block: pa.RecordBatch, n_shards: int) -> Iterator[pa.RecordBatch]:
    """Rows for the shards: text around anchors (``count`` > 0), sorted fingerprints of the
    strings of frequent anchors (0), and starts already known as repeated (-1)."""
    rows: list[tuple[int, int, int, int, bytes]] = []
    spread = []
    docs = block.column("doc").to_pylist()
    for doc, text, marks in zip(docs, as_bytes(block.column("text")), block.column("marks").to_pylist()):
        found = np.frombuffer(b"".join(set(marks)), dtype=ANCHOR)
        found = found[np.argsort(found["first"])]
        known = found[found["state"] & REPEATED > 0]
        if len(known):
            # The first and last start cover all between them: a run has fewer than LENGTH.
            ends = np.union1d(known["first"], known["first"] + known["count"] - 1)
            settled = np.zeros(len(ends), dtype=STRING)
            settled["doc"], settled["at"] = doc, ends
            rows.append((doc, doc, 0, -1, settled.tobytes()))
        near = found[found["state"] & (COMPARE | FREQUENT) == COMPARE]
        rows += [(key, doc, a, n, text[a:a + n + LENGTH - 1]) for key, a, n in
                 zip(near["hash"].view(np.int64).tolist(), near["first"].tolist(), near["count"].tolist())]
        often = found[found["state"] & FREQUENT > 0]
        if len(often):
            at = ranges(often["first"].astype(np.int64), often["count"].astype(np.int64))
            hashes = gram_hashes(np.frombuffer(text, dtype=np.uint8))
            strings = np.empty(len(at), dtype=STRING)
            strings["doc"], strings["at"] = doc, at
            whole = hashes[at]
            for step in range(GRAM, LENGTH, GRAM):
                whole = _mix(whole, hashes[at + step])
            strings["hash"] = whole
            spread.append(strings)
    if spread:
        strings = np.concatenate(spread)
        strings = strings[np.argsort(strings["hash"])]
        limits = np.linspace(0, 2.0 ** 64, n_shards, endpoint=False).astype(np.uint64)
        cuts = np.append(np.searchsorted(strings["hash"], limits), len(strings))
        rows += [(i, 0, 0, 0, strings[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    for start in range(0, len(rows), 10_000):
        columns = list(zip(*rows[start:start + 10_000]))
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                         names=["key", "doc", "first", "count", "data"])


def _whole_keys(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.Table]:
    """Join sorted batches to tables of about ``most_bytes`` that hold all rows of their keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        while len(keys):
            if held and sum(b.nbytes for b in held) >= most_bytes:
                last = held[-1].column("key")[-1].as_py()
                same = int(np.searchsorted(keys != last, True))
                held.append(batch.slice(0, same))
                batch, keys = batch.slice(same), keys[same:]
                if not len(keys):
                    break
                yield pa.Table.from_batches(held)
                held = []
            else:
                part = min(len(keys), 4096)
                held.append(batch.slice(0, part))
                batch, keys = batch.slice(part), keys[part:]
    if held:
        yield pa.Table.from_batches(held)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes, a null text is empty; strings don't cross texts, and both copies of
    a string go, wherever they start. Returns one row per input row: ``id``, ``n_bytes``,
    ``spans`` (removed byte ranges: sorted, maximal) and ``kept`` (the other bytes, which may cut
    through characters). Rows with equal ids are kept apart; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Equal texts share a key and a result, so a table needs no unique ids. Only one of them is
    # searched: a text that has copies is repeated as a whole, which its anchors say from the start.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "doc", F.xxhash64("text"))
    distinct = texts.groupBy("doc").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    n_shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 4 * CHUNK):
            found = np.concatenate([anchors(t, d, REPEATED if n > 1 else 0) for t, d, n in zip(
                as_bytes(block.column("text")), block.column("doc").to_pylist(), block.column("copies").to_pylist())])
            if not len(found):
                continue
            found = _settle_block(found)
            # Settled anchors need no company and go anywhere.
            key = np.where(found["state"] & SETTLED > 0, found["doc"].view(np.uint64), found["hash"])
            shard = (_mix(key) % np.uint64(n_shards)).astype(np.int64)
            found = found[np.argsort(shard, kind="stable")]
            cuts = np.cumsum(np.bincount(shard, minlength=n_shards))
            parts = [(i, found[a:b].tobytes()) for i, (a, b) in enumerate(zip([0, *cuts[:-1]], cuts)) if b > a]
            yield pa.RecordBatch.from_pydict({"key": [i for i, _ in parts], "data": pa.array([d for _, d in parts], pa.binary())})

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches, 1):
            found = _decide(np.frombuffer(b"".join(table.column("data").to_pylist()), dtype=ANCHOR))
            order = np.argsort(found["doc"], kind="stable")
            found = found[order]
            first = np.flatnonzero(np.diff(found["doc"], prepend=found["doc"][:1] - 1))
            marks = [found[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(found)))]
            yield pa.RecordBatch.from_arrays([pa.array(found["doc"][first]), pa.array(marks, pa.binary())], names=["doc", "mark"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            yield from _cut(block, n_shards)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches, CHUNK):
            columns = [table.column(c).to_numpy() for c in ("doc", "first", "count")]
            yield from _compare(*columns, table.column("data").to_pylist())

    def dealt_anew(found: DataFrame) -> DataFrame:
        # With an exchange of its own right below the join, adaptive execution can split the
        # copies of one text over several tasks.
        return found.withColumn("doc", F.col("doc").bitwiseXOR(F.lit(0).cast("long")))

    marks = (distinct.mapInArrow(list_anchors, "key long, data binary").repartition("key").sortWithinPartitions("key")
             .mapInArrow(decide, "doc long, mark binary").groupBy("doc").agg(F.collect_list("mark").alias("marks")))
    removed = (distinct.join(marks, "doc").mapInArrow(cut, "key long, doc long, first long, count long, data binary")
               .repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc long, start long, end long")
               .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")))

    def keep(block: pa.RecordBatch) -> list[pa.Array]:
        texts, spans, kept = as_bytes(block.column("text")), [], []
        for text, found in zip(texts, block.column("ranges").to_pylist()):
            own: list[dict[str, int]] = []
            for r in found or ():
                if own and r["start"] <= own[-1]["end"]:
                    own[-1]["end"] = max(own[-1]["end"], r["end"])
                else:
                    own.append(r)
            edges = [0, *(x for r in own for x in (r["start"], r["end"])), len(text)]
            spans.append(own)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return [pa.array(map(len, texts), pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())]

    return add_columns(texts.join(dealt_anew(removed), "doc", "left").select("id", "text", "ranges"), "text",
                       "n_bytes long, spans array<struct<start:long,end:long>>, kept binary", keep, drop=["text", "ranges"])
