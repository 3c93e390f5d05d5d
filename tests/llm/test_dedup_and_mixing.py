"""Exact and near duplicates and source mixing against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finspark.llm import near_dedup
from finspark.llm.common import materialise
from finspark.llm.exact_dedup import exact_groups
from finspark.llm.mixing import in_mix_order, mix
from finspark.llm.near_dedup import near_duplicates
from tests.llm.helpers import ODD, documents, prose


def lower(text):
    return (text or "").encode().lower()


def test_exact_groups_match_brute_force(spark):
    base = prose(3, 3000)
    rows = ODD + [(10 + i, base[:-1] + end, "en", "a") for i, end in enumerate("xyxXz")]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    expected = Counter()
    for i, text, *_ in rows:
        same = groups[lower(text)]
        top = max((x for x in same if x is not None), default=None)
        expected[i, top, len(same), i == top, hashlib.sha256(lower(text)).hexdigest()] += 1
    got = exact_groups(documents(spark, rows, extra=True)).collect()
    assert Counter(map(tuple, got)) == expected
    assert exact_groups(documents(spark, [])).count() == 0


def test_groups_that_share_an_id_stay_apart(spark):
    first, second = "a" * 70, "b" * 70
    for ids in ([5, 9, 5, 9], [None] * 4):
        rows = [(i, start + "same end", "en", "a") for i, start in zip(ids, (first, first, second, second))]
        assert [r.group_size for r in exact_groups(documents(spark, rows)).collect()] == [2] * 4


def changed(text: str, every: int) -> str:
    return " ".join("new" if i % every == every // 2 else w for i, w in enumerate(text.split()))


def test_near_duplicates_link_slight_edits_only(spark):
    base = prose(5, 600)
    rows = [(20, base, "en", "a"), (21, changed(base, 200), "en", "a"), (22, changed(base, 9), "en", "a"),
            (23, base.upper(), "en", "b"), (24, prose(6, 600), "en", "b")]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, rows + ODD, extra=True)).collect()}
    assert [found[i].class_id for i in (20, 21, 22, 23, 24)] == [20, 20, 22, 20, 24]
    assert [found[i].kept for i in (20, 21, 22, 23, 24)] == [True, False, True, False, True]
    assert {found[i].class_id for i in (1, 2, 3)} == {1}
    assert found[None].class_id is None and found[None].kept
    assert near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_compare_all_members_of_a_band(spark, monkeypatch):
    # All texts share one band.  Each text of a chain is like the one before it only.
    signatures = near_dedup.signatures
    monkeypatch.setattr(near_dedup, "signatures", lambda *a: signatures(*a).withColumn("bands", F.array(F.lit(1).cast("long"))))
    old, new = prose(7, 600).split(), prose(8, 600).split()
    rows = [(100 + i, " ".join(new[:38 * i] + old[38 * i:]), "en", "a") for i in range(14)]
    rows += [(i, prose(50 + i, 200), "en", "a") for i in range(12)]
    found = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert found == {i: min(i, 100) for i, *_ in rows}


def test_only_shingles_of_candidates_leave_their_task(spark, monkeypatch, capsys):
    written = {}

    def keep(df, name):
        df.explain()
        written[name] = capsys.readouterr().out, (stored := materialise(df, name))
        return stored

    monkeypatch.setattr(near_dedup, "materialise", keep)
    text = prose(0, 200)
    rows = [(i, prose(i, 200), "en", "a") for i in range(50)] + [(50, changed(text, 50), "en", "a")]
    found = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert found == {i: i % 50 for i in range(51)}
    plan, sets = written["shingles"]
    assert "MapInArrow" in plan and "Exchange" not in plan
    assert {r.id for r in sets.collect()} == {0, 50}


def test_mix_stays_within_one_block_of_its_targets(spark):
    sizes = {"a": 600, "b": 300, "c": 100}
    rows = [(i, "t", "en", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    weights = {"a": 5.0, "b": 3.0, "c": 2.0}
    placed = mix(documents(spark, rows, extra=True), weights, block_docs=2).collect()
    assert len({r.position for r in placed}) == len(rows)
    assert all(r.release <= r.slot < r.deadline for r in placed)
    blocks = sorted({(r.slot, r.source) for r in placed})
    last = min(max(slot for slot, s in blocks if s == source) for source in sizes)
    served = Counter()
    for slot, source in blocks:
        served[source] += 1
        if slot <= last:
            assert all(abs(served[s] - (slot + 1) * w / 10) < 1 for s, w in weights.items())


def test_large_mix_follows_uneven_weights(spark):
    # One source holds a third of the weight and 19 share the rest; 300,000 and 37,000 documents each.
    sources = ["hot"] + [f"s{i}" for i in range(19)]
    pick = F.when(F.col("id") < 300_000, "hot").otherwise(F.concat(F.lit("s"), (F.col("id") % 19).cast("string")))
    docs = spark.range(1_003_000).select(F.col("id").alias("doc_id"), pick.alias("source"))
    weights = {"hot": 9.5} | {s: 1.0 for s in sources[1:]}
    placed = mix(docs, weights).select("source", "position").toPandas().sort_values("position")
    assert placed["position"].is_unique and len(placed) == 1_003_000
    last = placed.groupby("source")["position"].max().min() // 8 * 8  # before any source runs out
    order = placed["source"].to_numpy()[:last]
    assert placed["position"].to_numpy()[last - 1] == last - 1
    for source in sources:
        served = np.cumsum(order == source) - np.arange(1, last + 1) * weights[source] / 28.5
        assert abs(served).max() < 16


@given(st.lists(st.floats(0.001, 1000), min_size=1, max_size=30))
@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_every_slot_is_taken_once_whatever_the_weights(spark, drawn):
    weights = {str(i): w for i, w in enumerate(drawn)}
    docs = spark.range(400 * len(drawn)).select(F.col("id").alias("doc_id"), (F.col("id") % len(drawn)).cast("string").alias("source"))
    placed = mix(docs, weights, block_docs=4).select("source", "position").toPandas().sort_values("position")
    last = int(placed.groupby("source")["position"].max().min()) // 2 * 2
    assert placed["position"].tolist()[:last] == list(range(last))
    for source, weight in weights.items():
        served = np.cumsum(placed["source"].to_numpy()[:last] == source) - np.arange(1, last + 1) * weight / sum(drawn)
        assert abs(served).max(initial=0) < 4


def test_mixing_keeps_every_row_and_column(spark):
    docs = documents(spark, ODD, extra=True)
    mixed = in_mix_order(docs)
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))
    assert in_mix_order(documents(spark, [])).count() == 0
