"""Operators that compare rows: near-duplicates, repeated strings, top-k search, pages, revisits."""

from __future__ import annotations

import datetime
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import repeats
from quarry.llm.html_text import extract_main_text, main_text
from quarry.llm.metric_tree import MTree, largest_inner_products
from quarry.llm.revisits import canonical_url, resolve_revisits
from quarry.llm.simhash import anchors, fingerprint, near_duplicates


def test_anchors_bring_close_fingerprints_together(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(200):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), draw.randint(0, 2)):
            b ^= 1 << bit
        rows.append(tuple(v - (v >> 63 << 64) for v in (a, b)))
    pairs = spark.createDataFrame(rows, "a long, b long")
    assert pairs.where(~F.arrays_overlap(anchors(F.col("a")), anchors(F.col("b")))).count() == 0


def test_components_match_brute_force(spark, docs, texts, no_docs):
    draw = random.Random(4)
    base = [f"w{draw.randrange(500)}" for _ in range(400)]
    near = []
    for i in range(60):
        copy = list(base)
        for _ in range(i // 6):
            copy[draw.randrange(400)] = "new"
        near.append(" ".join(copy))
    prints = [fingerprint((t or "").encode(), 3) for t in near]
    label = list(range(len(near)))
    for _ in near:
        label = [min(label[j] for j in range(len(near)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(near))]
    rows = spark.createDataFrame(list(enumerate(near)), "doc_id long, text string")
    assert sorted((r["id"], r["component"]) for r in near_duplicates(rows).collect()) == list(enumerate(label))
    odd = near_duplicates(docs).collect()
    assert len(odd) == len(texts) + 1 and {r["component"] for r in odd if r["id"] < 3} == {0}
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("spread_from", [16, 1])
def test_repeated_strings_match_brute_force(spark, no_docs, spread_from, monkeypatch):
    monkeypatch.setattr(repeats, "SPREAD_FROM", spread_from)
    draw = random.Random(6)
    shared = ["".join(draw.choices("abcdé ", k=n)) for n in (150, 199, 200, 320, 700)]
    texts = [None, "", "a" * 199, "a" * 450, shared[4], shared[4]]
    for _ in range(60):
        texts.append("".join(p for part in draw.sample(shared, 2) for p in (part, "".join(draw.choices("xyz", k=draw.randrange(60))))))
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    starts: dict[bytes, int] = {}
    data = [(t or "").encode() for t in texts]
    for d in data:
        for i in range(len(d) - 199):
            starts[d[i:i + 200]] = starts.get(d[i:i + 200], 0) + 1
    for r in found.collect():
        d = data[r["id"]]
        gone = np.zeros(len(d), dtype=bool)
        for i in range(len(d) - 199):
            if starts[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert r["n_bytes"] == len(d) and bytes(r["kept"]) == np.frombuffer(d, dtype=np.uint8)[~gone].tobytes()
        assert sum(s["end"] - s["start"] for s in r["spans"]) == gone.sum()
    assert repeats.remove_repeats(no_docs).count() == 0


def test_texts_with_equal_short_hashes_are_kept(spark):
    # The 32-bit xxHash of both texts is 1885935564, and their anchors are equal.
    start = hashlib.sha512(b"0").hexdigest() + hashlib.sha512(b"1").hexdigest()[:40]
    texts = [start + hashlib.md5(n).hexdigest() for n in (b"27031", b"29627")]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["id"]: bytes(r["kept"]).decode() for r in found.collect()} == dict(enumerate(texts))


def test_copies_of_a_text_are_searched_once(spark, monkeypatch):
    cut = repeats._cut

    def cut_distinct(block, n_shards):
        docs = block.column("doc").to_pylist()
        if len(set(docs)) < len(docs) or block.column("marks").nbytes > 2 * block.column("text").nbytes:
            raise ValueError("copies of a text are searched again")
        return cut(block, n_shards)

    monkeypatch.setattr(repeats, "_cut", cut_distinct)
    text = "".join(random.Random(7).choices("abcdefgh ", k=2500))
    texts = [text] * 300 + ["<" + text[:1000], "short", "short"]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(r["n_bytes"], bytes(r["kept"])) for r in found.collect()} == {(2500, b""), (1001, b"<"), (5, b"short")}


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(300, 8)).tolist()
    vectors[3], vectors[4], vectors[5], vectors[6] = None, [1.0, None], [float("nan")] * 8, vectors[7]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = [tuple(r) for r in largest_inner_products(rows, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()]
    ids = [i for i in range(300) if i not in (3, 4, 5)]
    whole = {i: np.floor(np.array(vectors[i], dtype=np.float32).astype(float) * 256).astype(int) for i in ids}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in ids if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == want
    assert largest_inner_products(rows.limit(0), F.lit(True)).count() == 0


def test_tree_search_is_exact_over_many_pages():
    draw = np.random.default_rng(8)
    centres = draw.integers(-3000, 3000, (20, 6))
    vectors = centres[draw.integers(0, 20, 9000)] + draw.integers(-40, 40, (9000, 6))
    vectors[100:3000] = vectors[100]  # one very common vector
    tree = MTree(np.arange(9000), vectors)
    for query in (0, 100, 5000):
        best: list[tuple[int, int]] = []
        tree.search(query, vectors[query], 5, best)
        scores = vectors @ vectors[query]
        want = sorted(((int(scores[i]), -i) for i in range(9000) if i != query), reverse=True)[:5]
        assert sorted(best, reverse=True) == want


def test_main_text_without_furniture_and_site_templates(spark):
    promo = '<div><p>Read our magazine</p></div>'
    page = ('<html><header>Top</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Cookies</div><article><h1>T{0} &amp; more</h1>'
            f'<p>Some <b>text</b>,<br>line &nbsp; two<p>Same line everywhere</p>{promo}</article>'
            '<div id="comments"><p>nice</p></div><footer>End</footer><script>x="</p>"</script>')
    rows = [(f"http://a.example/{i}", page.replace("{0}", str(i))) for i in range(8)]
    rows += [("http://b.example/1", page.replace("{0}", "9")), (None, "<p>plain &lt;text"), ("bad url", None), ("x", "")]
    got = {r["url"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    own = "{} & more\nSome text, line two\nSame line everywhere"
    assert got["http://a.example/3"] == own.format("T3")
    assert got["http://b.example/1"] == own.format("T9") + "\nRead our magazine"
    assert (got[None], got["bad url"], got["x"]) == ("plain <text", "", "")


def test_titles_in_ids_do_not_make_furniture():
    page = (b'<article><h1>T</h1><h2 id="related-work">Related work</h2><section id="search-algorithms"><p>Trees</p></section>'
            b'<div id="social-media-effects" data-id="search">Effects</div><div class="wide share">Share</div>'
            b'<div id="comments">Nice</div></article>')
    assert main_text(page) == "T\nRelated work\nTrees\nEffects"
    assert main_text(b'<h2 id="related-work">Work</h2><section id="search-trees">Trees</section><div id="site-footer">End</div>'
                     b'<section id="comments">Nice</section>') == "Work\nTrees"


def test_wrappers_that_hold_the_article_stay():
    body = b"<p>First part of the text.</p><p>And the second one.</p>"
    want = "First part of the text.\nAnd the second one."
    assert main_text(b"<html><head><title>T</title><body>" + body) == want
    assert main_text(b"<head><meta name=a><div>" + body + b"</div>") == want
    assert main_text(b'<body><form id="aspnetForm"><div class="menu">Home</div>' + body + b"</form>") == want
    assert main_text(b'<body><form><article>' + body + b"</article><p>Else</p></form>") == want
    assert main_text(b'<div class="elementor-widget">' + body + b"</div>") == want
    assert main_text(b'<div class="widget Blog">' + body + b'</div><div class="widget Label">Trees</div>') == want
    assert main_text(b'<div class="layout sidebar-right">' + body + b'<div class="sidebar">Other</div></div>') == want
    # Furniture stays furniture where it is longer than the article.
    assert main_text(b"<p>Short.</p><div id=comments>" + body + b"</div>") == "Short."
    assert main_text(b"<article>Short.</article><form>" + body + b"</form>") == "Short."
    assert main_text(b"<article>Short.</article><div class=widget><article>" + body + b"</article></div>") == "Short."


@pytest.mark.parametrize("n_pages", [50, 800])
def test_notices_without_a_telling_name_go_on_sites_of_any_size(spark, n_pages):
    def page(i):
        notice = "<p>We moved to a new address.</p><div>Call us any time</div>" if i < 60 else ""
        return f"<h1>Title {i}</h1><p>Text {i}</p>{notice}<p>Shared by few {i // 3}</p>"

    rows = [(i, "http://a.example/x", page(i)) for i in range(n_pages)]
    pages = spark.createDataFrame([*rows, *rows[:2]], "page_id int, url string, html string")
    got = extract_main_text(pages).collect()
    assert len(got) == n_pages + 2
    assert all(r["text"] == f"Title {r['page_id']}\nText {r['page_id']}\nShared by few {r['page_id'] // 3}" for r in got)
    assert extract_main_text(pages.where("false")).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    day = datetime.datetime(2024, 1, 1)

    def capture(number, hours, status, etag, url="http://www.A.example/p/?utm_source=x", digest=None):
        return (number, url, day + datetime.timedelta(hours=hours), status, {"ETag": etag, "Date": str(hours), "Server": str(status)}, digest)

    rows = [capture(1, 0, 304, "a"), capture(2, 1, 200, "a", digest="one"), capture(3, 2, 304, 'W/a', "https://a.example/p#top"),
            capture(4, 100, 200, "b", digest="two"), capture(5, 100, 304, "a"), capture(6, 300, 304, "b"), capture(7, 301, 304, "c"),
            capture(8, 301, 304, "c", url=None), capture(9, 302, 500, "b")]
    table = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string")
    got = {r["capture_id"]: r for r in resolve_revisits(table).collect()}
    assert {i: (r["outcome"], r["source_id"], r["payload_digest"]) for i, r in got.items()} == {
        1: ("no_response", None, None), 3: ("resolved", 2, "one"), 5: ("resolved", 2, "one"),
        6: ("resolved", 4, "two"), 7: ("changed", None, None), 8: ("no_response", None, None)}
    assert got[6]["headers"] == {"etag": "b", "date": "300", "server": "200"}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://Ex.com:80/A?b=2&a=1&ref=z"))).first()[0] == "ex.com/A?a=1&b=2"


def test_pipeline_keeps_clean_documents_and_columns(spark, docs, texts, no_docs, tmp_path):
    spark.createDataFrame([(1, "x1 the"), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (docs, no_docs):
        kept = table
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, kept, str(tmp_path))
            if name != "tokenization":
                assert kept.columns == table.columns
        ids = {r["doc_id"]: r for r in kept.collect()}
        assert all(r["exact"] for r in ids.values())
        if table is docs:
            assert not ids.keys() & {0, 1, 2, 3} and {texts.index("a"), texts.index("🙂 é")} <= ids.keys()


def test_near_duplicates_go_by_row_whatever_the_ids(spark, phrases):
    texts = [(None, phrases[2]), (None, phrases[3]), (4, phrases[4]), (4, phrases[1]), (2, phrases[4]), (5, phrases[3])]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "")
    assert {tuple(r) for r in kept.collect()} == {(None, phrases[2]), (5, phrases[3]), (2, phrases[4]), (4, phrases[1])}
    assert kept.count() == 4
