"""The corpus pipeline end to end on a small corpus made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.helpers import ODD, documents, prose


def test_stages_keep_clean_documents_and_drop_copies(spark, work_dir):
    base = prose(1, 400)
    rows = [(i, prose(100 + i, 50), "en", "ab"[i % 2]) for i in range(20, 40)]
    rows += [(50, base, "en", "a"), (51, base.upper(), "en", "a"), (52, base + " end", "en", "b")]
    docs = documents(spark, rows + ODD, extra=True)
    source = f"{work_dir}/corpus"
    docs.write.mode("overwrite").parquet(f"{source}/documents.parquet")
    result = corpus_pipeline.run(spark, source).collect()
    kept = [r.doc_id for r in result]
    assert set(range(20, 40)) <= set(kept)
    assert len({50, 51, 52} & set(kept)) == 1
    assert not {1, 2, 3, 7} & set(kept)
    assert all(r.n_tokens == len(r.ids) > 0 for r in result)


def test_texts_in_no_known_language_go_and_stay_where_none_is_known(spark):
    letters = {"one": "abcdef", "two": "defghi", "three": "ghijkl", "four": "jklmno"}
    rows = [(i, prose(i, 60, letters[lang]), lang, "a") for i, lang in enumerate(list(letters) * 60)]
    # Made up: letters that no language of the corpus uses.
    strange = [(1000 + i, prose(i, 60, "uvwxyz"), None, "a") for i in range(5)]
    kept = corpus_pipeline.keep_identified(spark, documents(spark, rows + strange), "")
    assert {r.doc_id for r in kept.collect()} == {i for i, *_ in rows}
    unlabelled = documents(spark, [(i, text, None, "a") for i, text, *_ in rows] + [(2000, "12 34", None, "a")])
    assert corpus_pipeline.keep_identified(spark, unlabelled, "").count() == len(rows)


def test_all_stages_but_the_last_return_the_input_columns(spark):
    docs = documents(spark, ODD, extra=True)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0


def test_rows_that_share_an_id_are_decided_by_their_own_text(spark):
    first, second = prose(1, 300), prose(2, 300)
    rows = [(5, first, "en", "a"), (7, first, "en", "a"), (5, second, "en", "a"), (5, second, "en", "b"), (None, first, "en", "a")]
    docs = documents(spark, rows)
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(7, first), (5, second)])
    rows = [(5, first, "en", "a"), (5, second, "en", "a"), (6, first + " end", "en", "a")]
    kept = {r.text.split()[0] for r in corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "").collect()}
    assert kept == {first.split()[0], second.split()[0]}


def test_tokens_carry_the_place_in_the_mix(spark, work_dir):
    rows = [(i, prose(i, 5 + i % 90), "en", "abc"[i % 7 % 3]) for i in range(3000)]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    mixed.write.option("maxRecordsPerFile", 700).parquet(f"{work_dir}/mixed")
    stored = spark.read.parquet(f"{work_dir}/mixed")
    assert len(stored.inputFiles()) > 1
    tokens = corpus_pipeline.encode_texts(spark, stored, "")
    # Encoding and decoding never run side by side: each needs Python workers of its own.
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    encoded = tokens.orderBy("position").collect()
    assert [r.doc_id for r in encoded] == [r.doc_id for r in mixed.collect()]
    assert [r.position for r in encoded] == list(range(3000))
