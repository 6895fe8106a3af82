"""Similar texts, ranked search and collocations, compared with plain versions. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import collocations, minhash, ranking
from quarry.llm.collocations import PhraseTrie, find_collocations
from quarry.llm.minhash import minima, shingle_set, similar_texts
from quarry.llm.ranking import rank_documents


def edited(draw: random.Random, words: list[str], changes: int) -> str:
    copy = list(words)
    for _ in range(changes):
        copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
    return " ".join(copy)


def components(sets: list[frozenset], percent: int) -> list[int]:
    label = list(range(len(sets)))
    linked = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    while (new := [min([label[i], *(label[j] for j in near)]) for i, near in enumerate(linked)]) != label:
        label = new
    return label


@pytest.mark.parametrize("chunk,part", [(512, 1 << 21), (5, 600)])
def test_similar_texts_match_brute_force(spark, texts, monkeypatch, chunk, part):
    monkeypatch.setattr(minhash, "CHUNK", chunk)
    monkeypatch.setattr(minhash, "PART", part)
    draw = random.Random(8)
    bases = [[f"w{draw.randrange(300)}" for _ in range(n)] for n in (8, 60, 200)]
    rows = [*texts, *texts[4:7], *(edited(draw, base, i % 12) for base in bases for i in range(40))]
    sets = []
    for text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append(frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset())
    found = similar_texts(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), shingle_words=4).collect()
    expected = components(sets, 80)
    assert sorted(tuple(r) for r in found) == [(i, len(s), expected[i]) for i, s in enumerate(sets)]
    assert len(set(expected)) < len(rows) - 20


def test_similar_texts_of_odd_tables(spark, docs, no_docs):
    assert similar_texts(docs).count() == docs.count()
    assert similar_texts(no_docs).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "d e f"), (3, "d e f"), (None, "x")], "doc_id long, text string")
    assert sorted((str(r["id"]), str(r["component"])) for r in similar_texts(unnamed).collect()) == [
        ("3", "3"), ("7", "3"), ("7", "7"), ("None", "7"), ("None", "None")]


def test_minima_estimate_the_share_in_common():
    a, b = (shingle_set(" ".join(map(str, r)).encode(), 1) for r in (range(900), range(100, 1000)))
    assert abs(np.mean(minima(a) == minima(b)) - 0.8) < 0.12


def ranked(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counts = [(i, Counter(re.findall(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").encode().lower()))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    rows = []
    for item, text in items.items():
        scores = []
        for i, own in counts:
            score = 0
            for term in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())):
                tf, df = own[term.encode()], sum(term.encode() in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 8 * (10 + 90 * own.total() * n_docs // n_terms)))
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_ranked_documents_match_brute_force(spark, texts, no_docs, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 4)
    monkeypatch.setattr(ranking, "SHARD", 300)
    draw = random.Random(9)
    words = [f"t{int(draw.paretovariate(0.6)) % 400}" for _ in range(6000)]
    rows = [*texts, *(" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(300))]
    rows += rows[20:30]  # equal scores
    items = {f"i{n}": " ".join(draw.choices(words, k=9)) for n in range(12)} | {"none": None, "strange": "zzz ??", "word": "the über T1"}
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = rank_documents(table, asked, k=5)
    assert sorted(tuple(r) for r in found.collect()) == sorted(ranked(list(enumerate(rows)), items, 5))
    assert rank_documents(no_docs, asked).count() == 0 == rank_documents(table, asked.limit(0)).count()
    monkeypatch.setattr(ranking, "PASS_BYTES", 100)  # several passes give the same
    assert sorted(map(tuple, rank_documents(table, asked, k=5).collect())) == sorted(map(tuple, found.collect()))


def strongest(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    rows = []
    for lang, own in counts.items():
        phrases = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        inner = {part for p, n in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * n >= 50 * own[part]}
        scored = []
        for p, n in phrases.items():
            if p not in inner:
                score, cut = min((10**6 * n * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        total = sum(n for p, n in own.items() if len(p) == 1)
        rows += [(lang, i, p.decode(), -n, left, right, total, -score) for i, (score, n, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_collocations_match_brute_force(spark, texts, no_docs, monkeypatch, small):
    if small:  # containers burst, spill and renumber all the time; phrases cross the stretches
        for name, value in {"BURST": 2, "MOST_ENTRIES": 50, "STRETCH": 7, "LEAST_MERGED": 3}.items():
            monkeypatch.setattr(collocations, name, value)
    draw = random.Random(10)
    words = ["New", "York", "city", "of", "a", "é!", "x,", "b\n", "über", "\x00", "end."]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(words, k=draw.randrange(30)))) for _ in range(200)]
    rows += [("en", t) for t in texts]
    found = find_collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), least_count=5, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(strongest(rows, 5, 40))
    assert find_collocations(no_docs).count() == 0


def test_burst_containers_keep_all_counts():
    trie = PhraseTrie(2)
    keys = np.random.default_rng(1).integers(0, 3, 300_000) << 20 | np.random.default_rng(2).integers(0, 60_000, 300_000)
    for part in np.split(keys, 10):
        trie.add(part)
    assert trie.burst
    found = Counter()
    for run, counts in trie.spill(0):
        assert (np.diff(run) > 0).all()
        found.update(dict(zip(run.tolist(), counts.tolist())))
    assert found == Counter(keys.tolist()) and not len(trie)
