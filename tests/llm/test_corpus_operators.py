"""Corpus operators on small tables that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

from casewait.llm import html_text, mixing, near_duplicates, quality_rules, sharding, vector_search

DOCS = "doc_id long, text string, lang string, source string"


def _words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def _documents(spark):
    """Random texts with copies, near copies, nulls and an empty text."""
    rng = random.Random(11)
    rows = [(0, None, None, None), (1, "", "en", "a"), (2, "one", "en", "a"), (3, "one", "en", "b")]
    for i in range(4, 60):
        rows.append((i, " ".join(_words(rng, 60)), "en", rng.choice("ab")))
    base = _words(rng, 100)
    for i in range(60, 90):  # near copies of one text
        changed = [w if rng.random() > 0.01 else "new" for w in base]
        rows.append((i, " ".join(changed), "de", "a"))
    return spark.createDataFrame(rows, DOCS), {r[0]: r[1] for r in rows}


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    docs, texts = _documents(spark)
    sets = {}
    for i, text in texts.items():
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k : k + 2]) for k in range(max(1, len(own) - 1))} if own else set()
    smallest = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
        if all(smallest[smallest[i]] == smallest[i] for i in texts):
            break
    found = near_duplicates.link_near_duplicates(docs, words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == smallest
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_shards_are_even_and_keep_links_together(spark):
    rows = spark.createDataFrame([(i, "hot" if i < 40 else f"k{i // 2 if i < 80 else i}") for i in range(200)], "id long, link string")
    found = sharding.assign_shards(rows, "link", "id", 4).collect()
    sizes = Counter(r["shard"] for r in found)
    assert sorted(sizes.values()) == [50] * 4
    assert {(r["shard"], r["slot"]) for r in found} == {(s, k) for s in range(4) for k in range(50)}
    assert len({r["shard"] for r in found if r["link"] == "hot"}) == 1


def test_a_link_larger_than_a_shard_takes_few_shards_and_splits_no_other(spark):
    links = ["hot"] * 800 + ["big"] * 90 + [f"k{i // 4}" for i in range(310)] + [f"single{i}" for i in range(1200)]
    rows = spark.createDataFrame(list(enumerate(links)), "id long, link string")
    found = sharding.assign_shards(rows, "link", "id", 24).collect()
    assert {(r["shard"], r["slot"]) for r in found} == {(s, k) for s in range(24) for k in range(100)}
    assert sorted(r["id"] for r in found) == list(range(2400))
    spans = Counter(link for link, _ in {(r["link"], r["shard"]) for r in found})
    assert spans.pop("hot") == 8 and set(spans.values()) == {1}


def test_search_matches_brute_force_with_ties(spark):
    rng = random.Random(2)
    rows = [(i, [float(rng.randint(-2, 2)) for _ in range(3)]) for i in range(60)]
    odd = [(100, None), (101, [1.0, None, 0.0]), (102, [float("nan")] * 3), (103, [])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), 1)
    found = vector_search.nearest(vectors.where("vec_id < 3"), vectors, 5).collect()
    expected = set()
    for q, v in rows[:3]:
        scores = sorted((-sum(int(a * b) for a, b in zip(v, w)), i) for i, w in rows if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert set(map(tuple, found)) == expected


def test_mix_comes_near_its_targets(spark):
    docs, texts = _documents(spark)
    found = mixing.mix_documents(docs.select("doc_id", "source", "text")).toPandas()
    assert len(found) == len(texts) and found.copies.between(0, 2).all()
    for _, own in found.groupby("source", dropna=False):
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= 60


def test_rules_reject_outliers_only(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(_words(rng, rng.randint(60, 200))), "en", "a") for i in range(300)]
    rows += [(300, " ".join(w + "###" for w in _words(rng, 100)), "en", "a"), (301, "short", None, None), (302, None, "en", "a")]
    found = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i, kept in found.items() if not kept] == [300, 301, 302]


def test_rules_read_each_text_once(spark, capsys):
    docs, _ = _documents(spark)
    quality_rules.apply_rules(docs).where("kept").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_rules_reject_the_same_outliers_in_small_tables(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(_words(rng, rng.randint(60, 200))), "en", "ab"[i % 2]) for i in range(30)]
    noise = " ".join(w + "###" for w in _words(rng, 100))  # made up for the test
    rows += [(30, noise, "en", "a"), (31, noise, "de", "c")]
    found = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i, kept in found.items() if not kept] == [30, 31]


def test_pages_follow_their_host_and_empty_tables_work(spark):
    page = "<body><div class='post-{i}'><p>Text {i} of a made-up page</p></div></body>"
    rows = [(i, "http://h.example/x", page.replace("{i}", str(i))) for i in range(3)] + [(9, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()} == {
        0: "Text 0 of a made-up page", 1: "Text 1 of a made-up page", 2: "Text 2 of a made-up page", 9: "",
    }
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_shards_when_nearly_all_rows_are_linked(spark):
    links = [f"k{i // 3}" for i in range(1197)] + [None, None, "single"]
    rows = spark.createDataFrame([(i, link, "x") for i, link in enumerate(links)], "id long, link string, shard string")
    found = sharding.assign_shards(rows, "link", "id", 7).collect()
    sizes = Counter(r["shard"] for r in found)
    assert sorted(sizes.values()) == [171] * 4 + [172] * 3 and len({r["id"] for r in found}) == 1200
    spans = Counter(link for link, _ in {(r["link"], r["shard"]) for r in found if r["link"]})
    assert sum(n > 1 for n in spans.values()) <= 20
    assert sharding.assign_shards(rows.where("id < 0"), "link", "id", 7).count() == 0
