"""MinHash near-duplicates: texts whose sets of word shingles are alike.

Each text is signed with the minima of many universal hashes over its shingles. Texts that agree
in a whole band of minima meet, and signatures that may belong to linked texts put them into one
cluster. Within a cluster the full sets decide. Tasks only return the links that hold groups
together, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, as_bytes, ranges
from quarry.llm.components import connected_components, spanning_links
from quarry.session import checkpoint_dir, ship_package

HASHES = 128
BAND = 4  # minima per band; texts with 80% in common miss all 32 bands once in 20 million times
PIECE = 1024  # shingles hashed at once
CHUNK = 512  # texts of a band that a task compares with each other
FURTHER_BANDS = 3  # second bands that divide a band with more texts than that
PART = 1 << 21  # shingles of a cluster whose sets a task holds

_draw = np.random.default_rng(42)
MULTIPLIERS = _draw.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _draw.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted hashes of the different word shingles; a text with fewer words is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), dtype=np.uint64, count=len(words) - width + 1))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash ``a * x + b`` over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), PIECE):
        values = MULTIPLIERS[:, None] * hashes[None, start:start + PIECE] + SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One number per band of each row, which also depends on the band's place."""
    parts = signatures.reshape(len(signatures), -1, BAND)
    mixed = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(BAND):
        mixed = (mixed ^ parts[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _sign(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` (the identity of a text's set, null if empty), ``n_shingles``, ``bands`` and ``signature``."""
    def sign(block: pa.RecordBatch) -> list[pa.Array]:
        sets = [shingle_set(t, shingle_words) for t in as_bytes(block.column("text"))]
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        least = np.array([minima(s) for s in sets])
        empty = sizes == 0
        nodes = np.array([xxhash.xxh64_intdigest(s) for s in sets], dtype=np.uint64).view(np.int64)
        # The lowest byte of each minimum is enough to compare signatures.
        return [pa.array(nodes, mask=empty), pa.array(sizes), pa.array(list(_bands(least)), pa.list_(pa.int64()), mask=empty),
                pa.array([row.tobytes() for row in least.astype(np.uint8)], pa.binary())]

    return add_columns(docs, "text", "node long, n_shingles long, bands array<long>, signature binary", sign, drop=["text"])


def _alike(batches: Iterator[pa.RecordBatch], least_equal: int, share: float) -> Iterator[pa.RecordBatch]:
    """Links that connect the members whose signatures agree in ``least_equal`` places.

    Sets whose sizes differ too much can't have the wanted share of their union in common.
    """
    for batch in batches:
        members = batch.column("members")
        flat = members.flatten()
        node, size = (flat.field(name).to_numpy() for name in ("node", "n_shingles"))
        signature = np.frombuffer(b"".join(flat.field("signature").to_pylist()), dtype=np.uint8).reshape(-1, HASHES)
        group = np.repeat(np.arange(len(members)), np.diff(members.offsets.to_numpy()))
        found = [np.zeros((2, 0), dtype=np.int64)]
        first = np.arange(len(node) - 1)
        for lag in range(1, len(node)):
            first = first[first + lag < len(node)]
            first = first[group[first] == group[first + lag]]
            if not first.size:
                break
            a, b = size[first], size[first + lag]
            near = first[np.minimum(a, b) >= share * np.maximum(a, b)]
            near = near[np.count_nonzero(signature[near] == signature[near + lag], axis=1) >= least_equal]
            found.append(np.stack((node[near], node[near + lag])))
            if sum(x.shape[1] for x in found) > 1 << 20:
                found = [np.stack(spanning_links(*np.concatenate(found, axis=1)))]
        a, b = spanning_links(*np.concatenate(found, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _clusters(nodes: DataFrame, least_percent: int) -> DataFrame:
    """``node`` and ``cluster``: linked texts are in one cluster, but not all texts of one are linked."""
    members = nodes.select("node", F.posexplode("bands").alias("place", "key"))

    def with_size(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")

    sized = with_size(members).checkpoint()
    # Members of a large band also meet by further bands, where only similar texts are left.
    large = sized.where(F.col("size") > CHUNK).join(nodes.select("node", "bands"), "node")
    others = F.transform(F.sequence(F.lit(1), F.lit(FURTHER_BANDS)),
                         lambda i: F.xxhash64("key", F.element_at("bands", (F.col("place") + i) % (HASHES // BAND) + 1)))
    divided = with_size(large.select("node", F.explode(others).alias("key")))
    met = sized.select("key", "node", "size").union(divided.select("key", "node", "size")).withColumn(
        "part", F.pmod(F.xxhash64("key", "node"), F.ceil(F.col("size") / CHUNK)))
    gathered = (met.join(nodes.select("node", "n_shingles", "signature"), "node").groupBy("key", "part")
                .agg(F.collect_list(F.struct("node", "n_shingles", "signature")).alias("members")).where(F.size("members") > 1))
    share = least_percent / 100
    least_equal = int(HASHES * share - 6 * (HASHES * share * (1 - share)) ** 0.5)  # six standard deviations
    links = gathered.select("members").mapInArrow(lambda b: _alike(b, least_equal, share), "a long, b long")
    return connected_components(links).withColumnRenamed("component", "cluster")


def _linked(nodes: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], least_percent: int) -> list[tuple[int, int]]:
    """Links that hold together what the full sets connect; members with equal labels are connected already."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), dtype=bool)
    links, rest = [], np.arange(len(nodes))
    while rest.size:
        own = labels[rest] == labels[rest[0]]
        waiting, rest = rest[own].tolist(), rest[~own]
        while waiting and rest.size:
            x = waiting.pop()
            close = rest[100 * np.minimum(sizes[rest], sizes[x]) >= least_percent * np.maximum(sizes[rest], sizes[x])]
            if not close.size:
                continue
            marked[codes[starts[x]:starts[x] + sizes[x]]] = True
            inside = marked[codes[ranges(starts[close], sizes[close])]].astype(np.int64)
            common = np.add.reduceat(inside, np.cumsum(sizes[close]) - sizes[close])
            marked[codes[starts[x]:starts[x] + sizes[x]]] = False
            near = close[100 * common >= least_percent * (sizes[close] + sizes[x] - common)]
            reached, first = np.unique(labels[near], return_index=True)
            links += [(int(nodes[x]), int(nodes[y])) for y in near[first]]
            moved = np.isin(labels[rest], reached)
            waiting += rest[moved].tolist()
            rest = rest[~moved]
    return links


def _confirmed(rows: DataFrame, least_percent: int) -> DataFrame:
    """Links ``a, b`` within each part of the rows ``cluster, part, node, label, hashes``."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column("members"):
                flat = members.values
                links += _linked(flat.field("node").to_numpy(), flat.field("label").to_numpy(),
                                 [s.values.to_numpy() for s in flat.field("hashes")], least_percent)
            a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    gathered = rows.groupBy("cluster", "part").agg(F.collect_list(F.struct("node", "label", "hashes")).alias("members"))
    return gathered.where(F.size("members") > 1).select("members").mapInArrow(confirm, "a long, b long")


def _full_sets(docs: DataFrame, owners: DataFrame, clusters: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and its ``hashes`` for all texts in clusters."""
    def sets(block: pa.RecordBatch) -> list[pa.Array]:
        found = [shingle_set(t, shingle_words) for t in as_bytes(block.column("text"))]
        nodes = np.array([xxhash.xxh64_intdigest(s) for s in found], dtype=np.uint64).view(np.int64)
        return [pa.array(nodes), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))]

    ids = clusters.join(owners, "node").select(F.coalesce("first_id", F.lit(0)).alias("key")).distinct()
    texts = docs.withColumn("key", F.coalesce("id", F.lit(0))).join(ids, "key", "left_semi").select("text")
    return add_columns(texts, "text", "node long, hashes array<long>", sets, drop=["text"]).dropDuplicates(["node"])


def similar_texts(docs: DataFrame, shingle_words: int = 5, least_percent: int = 80,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group rows linked by steps between texts that share ``least_percent`` of their word shingles.

    Words are separated by ASCII white space, with A-Z lower-cased; a text with fewer words than
    a shingle is one shingle. Returns one row per input row: ``id`` (as a long), ``n_shingles``
    (different ones) and ``component``, the smallest id of the group. Null texts and texts without
    words are linked with nothing. Rows without an id are grouped too, but never name a group of
    others. The share should be 80 percent or more, for which the bands are laid out.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _sign(docs, shingle_words).checkpoint()
    named = signed.where("node is not null")
    nodes = named.select("node", "n_shingles", "bands", "signature").dropDuplicates(["node"]).checkpoint()
    owners = named.groupBy("node").agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))

    clusters = _clusters(nodes, least_percent)
    parts = (clusters.join(owners, "node").groupBy("cluster").agg(F.sum("n_shingles").alias("size"))
             .select("cluster", F.ceil(F.col("size") / PART).alias("parts")))
    own_part = F.pmod(F.xxhash64("node"), "parts")
    full = (_full_sets(docs, owners, clusters, shingle_words).join(clusters, "node").join(parts, "cluster")
            .withColumns({"part": own_part, "label": F.col("node")}).checkpoint())
    links = _confirmed(full, least_percent).checkpoint()
    groups = connected_components(links)

    # Clusters in several parts: texts outside the largest group meet every part.
    divided = full.where("parts > 1")
    if not divided.isEmpty():
        labelled = divided.drop("label").join(groups, "node", "left").withColumn("label", F.coalesce("component", "node"))
        main = (labelled.groupBy("cluster", "label").agg(F.count("*").alias("n")).groupBy("cluster")
                .agg(F.max(F.struct("n", "label"))["label"].alias("main")))
        spread = F.when(F.col("label") == F.col("main"), F.array("part")).otherwise(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        met = labelled.join(main, "cluster").withColumn("part", F.explode(spread))
        groups = connected_components(links.union(_confirmed(met, least_percent)))

    grouped = owners.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component"))
    component = grouped.join(smallest, "group").select("node", "component")
    return signed.select("id", "n_shingles", "node").join(component, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))
