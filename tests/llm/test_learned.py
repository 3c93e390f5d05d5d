"""Learned operators: held-out accuracy, recall and exact base figures on small corpora."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F
from finspark.llm import language_id, nearest, toxicity
from tests.llm.helpers import ODD, documents, prose


def test_languages_are_told_apart(spark):
    letters = {"one": "abcdef", "two": "defghi"}
    rows = [(i, prose(i, 40, letters[lang]), lang, None)
            for i, lang in enumerate(random.Random(2).choices(["one", "two"], k=200))]
    model = language_id.fit(documents(spark, rows[:100]))
    docs = documents(spark, rows[100:], extra=True)
    found = docs.select("lang", language_id.language(docs, model).alias("f")).select("lang", "f.*")
    assert np.mean([r[0] == r[1] for r in found.collect()]) > 0.95


def test_language_of_odd_texts_is_defined(spark):
    docs = documents(spark, ODD, extra=True)
    found = docs.select("doc_id", language_id.language(docs, language_id.fit(docs)).alias("f")).collect()
    assert {r.doc_id for r in found if r.f.lang == "und"} == {1, 2, 3, 7}
    assert all(0 <= r.f.score <= 1 for r in found)
    nothing = documents(spark, [])
    assert language_id.fit(nothing) is None
    assert docs.select(language_id.language(docs, None).alias("f")).where("f.lang = 'und'").count() == len(ODD)


def test_toxic_texts_score_higher_without_any_clean_label(spark):
    # "grobble" and "snarg" are invented insults.
    draw = random.Random(3)
    rows, toxic = [], []
    for i in range(600):
        text = prose(i, 60)
        if i % 5 == 0:
            text += " " + draw.choice(["grobble", "snarg", "grobbler"]) + " " + prose(i + 9999, 5)
            toxic.append(i)
        rows.append((i, text, "en", "a"))
    docs = documents(spark, rows + [(1001, None, None, None), (1002, "", None, None)])
    confirmed = spark.createDataFrame([(i,) for i in toxic if i < 400], "doc_id long")
    model = toxicity.fit(docs.where("doc_id < 400"), confirmed, 0.2)
    score = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(docs, model)).collect()}
    held = [i for i in range(400, 600)]
    assert np.mean([(score[i] >= 0.3) == (i % 5 == 0) for i in held]) > 0.95
    assert score[1001] == score[1002] < 0.3
    none = toxicity.fit(docs, confirmed.limit(0), 0.2)
    assert docs.select(toxicity.toxicity(docs, none).alias("s")).agg(F.max("s")).first()[0] <= 0.2 + 1e-9


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(1500, 8)).astype(np.float32)
    x[::3] = x[0]  # a third of all vectors are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [float("nan")] * 8), (2004, [1.0, None] * 4),
           (2005, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest(table, table.where("vec_id % 50 = 0"), 10).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 50))
    hits = 0
    for q, got in found.items():
        gap = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        gap[q] = np.inf
        best = np.lexsort((np.arange(len(x)), gap))[:10]
        hits += len(set(best) & {i for i, _ in got})
        assert all(math.isclose(s, gap[i], abs_tol=1e-12) for i, s in got)
        assert got == sorted(got, key=lambda g: (g[1], g[0]))
        if q % 3 == 0:
            assert [i for i, _ in got] == best.tolist()
    assert hits >= 0.9 * 10 * len(found)
    assert nearest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_nearest_vectors_are_found_among_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_LENGTH", 16)
    x = np.random.default_rng(4).normal(size=(16_000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest.nearest(table, table.where("vec_id % 400 = 0"), 10).collect()
    hits = 0
    for q in range(0, len(x), 400):
        gap = ((x - x[q]) ** 2).sum(1)
        hits += len(set(np.argsort(gap)[1:11]) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 400 and hits >= 0.9 * 400


def test_language_weights_and_least_score_come_from_all_texts(spark):
    letters = {"one": "abcdef", "two": "defghi"}
    rows = [(i, prose(i, 12, letters[lang]), lang, None) for i, lang in enumerate(["one", "two"] * 1500)]
    docs = documents(spark, rows)
    model = language_id.fit(docs, per_language=8)
    sums = dict(language_id.kernel_products(docs.select("lang", "text"), model.languages, model.landmarks))
    assert [sums[i][-1] for i in range(2)] == [1500, 1500]
    scores = model.scores([r[1] for r in rows]).max(1)
    assert math.isclose(language_id.least_score(docs, model), 0.5 + (np.quantile(scores, 0.01) - 0.5) / 4, abs_tol=1e-4)
