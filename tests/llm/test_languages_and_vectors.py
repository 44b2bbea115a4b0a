"""Language identification, hard negatives and whitening on small tables that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewait.llm import hard_negatives, language_id, subwords, whitening

VECTORS = "vec_id long, embedding array<double>, label int"
# Made-up rows that no vector operator may use: null, empty, null and non-finite components, another length.
ODD = [(900, None, 1), (901, [], 1), (902, [1.0, None, 0.0, 0.0], 1), (903, [float("nan")] * 4, 1),
       (904, [float("inf"), 0.0, 0.0, 0.0], 1), (905, [1.0], 1)]


def _texts(syllables, n, rng, words=30):
    return [" ".join("".join(rng.choices(syllables, k=2)) for _ in range(rng.randint(2, words))) for _ in range(n)]


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    rng = random.Random(3)
    kinds = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "er", "ung", "ein"], "xc": ["qu", "eau", "oix", "ette"]}
    rows = [(lang, text) for lang, syllables in kinds.items() for text in _texts(syllables, 80, rng)]
    docs = spark.createDataFrame([(i, t, lang, "kept") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, score string")
    model = language_id.train(docs.where("doc_id % 4 != 2"))
    odd = [(1000, None, None, "x"), (1001, "", "xa", "x"), (1002, "12 ... 7", "xb", "x"), (1003, "kato miru " * 400_000, "xa", "x")]
    found = {r["doc_id"]: r for r in language_id.identify(docs.union(spark.createDataFrame(odd, docs.schema)), model).collect()}
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "xa"]
    assert not any(found[i]["accepted"] or found[i]["score"] for i in (1000, 1001, 1002))
    held_out = [(found[i]["lang_pred"], lang) for i, (lang, _) in enumerate(rows) if i % 4 == 2]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nonsense = language_id.identify(spark.createDataFrame([(1, "жщъ ѫѭѩ")], "doc_id long, text string"), model).first()
    assert nonsense["lang_pred"] in kinds and nonsense["score"] < 0.7


def test_languages_without_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.train(docs) is None and language_id.train(docs.limit(0)) is None
    assert language_id.identify(docs, None).select("lang_pred", "score", "accepted").first() == ("und", 0.0, False)


def test_long_texts_are_hashed_without_cutting_a_word(monkeypatch):
    text = "some words, and more of them"
    whole = np.sort(np.concatenate([b for b in subwords.text_buckets(text, 12)][:1]))
    monkeypatch.setattr(subwords, "BLOCK", 6)
    words = [b for i, b in enumerate(subwords.text_buckets(text, 12)) if i % 4 == 0]
    assert len(words) > 1 and (np.sort(np.concatenate(words)) == whole).all()


def _brute_force(rows, anchors, positives, negatives):
    found = set()
    for a in anchors:
        v, label = rows[a]
        order = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (w, _) in rows.items() if i != a)
        same = [(i, -s) for s, i in order if rows[i][1] == label][:positives]
        for p, score in same:
            inside = [(i, -s) for s, i in order if rows[i][1] != label and 50 * score <= -100 * s <= 95 * score]
            found |= {(a, p, k + 1, i, score, s) for k, (i, s) in enumerate(inside[:negatives])}
    return found


@pytest.mark.parametrize("size", [3, 12])
def test_hard_negatives_match_brute_force_with_ties(spark, size):
    rng = random.Random(size)
    rows = {i: ([rng.randint(-3, 3) for _ in range(size)], rng.choice([1, 1, 1, 2, 3])) for i in range(150)}
    rows[150] = ([1] * size, 9)  # alone in its label
    odd = [(i, (v * 4)[:size] if v and len(v) > 1 else v, label) for i, v, label in ODD] + [(906, [1.0] * size, None)]
    table = spark.createDataFrame([(i, [float(x) for x in v], label) for i, (v, label) in rows.items()] + odd, VECTORS)
    table = table.union(table.where("vec_id < 5")).repartition(5)  # repeated rows count once
    found = hard_negatives.mine(hard_negatives.labelled_vectors(table, 1), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _brute_force(rows, range(0, 151, 10), 5, 3)


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame(ODD, VECTORS).where("embedding is null")
    assert hard_negatives.mine(hard_negatives.labelled_vectors(table), F.col("vec_id") > 0).count() == 0


def test_whitening_matches_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(400, 6)) * [90, 40, 20, 9, 4, 0]) / 4
    rows = [(i, [float(c) for c in v], 0) for i, v in enumerate(x)] + ODD
    found = whitening.whiten(whitening.whole_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), 4, 10**6), 32).toPandas()
    assert len(found) == 400 * 5  # the last dimension never varies, and other lengths are left out
    centred = x * 4 - (x * 4).mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ axes[:, :0:-1] / np.sqrt(variances[:0:-1])
    own = found.sort_values(["vec_id", "component"])
    white = own.whitened.to_numpy().reshape(400, 5)
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-10
    whole = (x * 4).astype(int)
    assert own.deviation[::5].tolist() == ((400 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(own.explained[:5], variances[:0:-1] / variances.sum()) and own.identity_error.max() < 1e-12


def test_leading_pairs_of_a_large_matrix_with_equal_eigenvalues():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(300, 300)))[0]
    values = np.concatenate([[50.0, 50.0, 30.0], rng.uniform(0, 20, 297)])
    matrix = (axes * values) @ axes.T
    found, vectors = whitening.leading_pairs(lambda t: matrix @ t, 300, 12)
    assert np.allclose(found, np.sort(values)[::-1][:12], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-11


def test_whitening_rows_without_variance_and_very_large_sums(spark):
    same = spark.createDataFrame([(i, [1, 2]) for i in range(3)], "vec_id long, x array<long>")
    assert whitening.whiten(same, 2).count() == 0 and whitening.whiten(same.limit(0), 2).count() == 0
    far = spark.createDataFrame([(0, [0, 0]), (1, [2**33, 1])], "vec_id long, x array<long>")
    assert {r["deviation"] for r in whitening.whiten(far, 1).collect()} == {None}
