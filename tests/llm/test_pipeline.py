"""Stages of the corpus pipeline, on rows made up for the tests."""

import random

import pytest

import corpus_pipeline
from laudex.llm.common import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows(ids):
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(10_000)}" for _ in range(80)) for _ in ids]
    return [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix])
def test_rows_stay_the_same_when_files_are_split_anew(spark, stage):
    rows = made_up_rows(range(40))
    docs = stored(spark.createDataFrame(rows, COLUMNS).repartition(8), "split-test")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        kept = stage(spark, docs, "")
        spark.conf.set("spark.sql.files.minPartitionNum", "8")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        assert sorted({tuple(r) for r in kept.collect()}) == rows
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_different_texts_with_missing_or_repeated_ids_are_kept(spark):
    rows = made_up_rows([None, None, None, 7, 7, 8])
    copies = [rows[0], rows[3]]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows + copies, COLUMNS), "").collect()
    assert sorted(r.text for r in kept) == sorted(r[1] for r in rows)


def test_documents_stay_when_none_names_its_language(spark):
    rows = [(i, t, None, s, n) for i, t, _, s, n in made_up_rows(range(9))]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(map(tuple, kept.collect())) == rows


def test_texts_in_no_language_go(spark):
    draw = random.Random(1)
    words = {"en": ["the", "and", "house", "with"], "de": ["und", "das", "nicht", "über"]}
    rows = [(i, " ".join(draw.choices(words[k], k=30)), k, "web", 0) for i, k in enumerate(["en", "de"] * 60)]
    odd = [(500, None, "en", None, None), (501, "", None, "web", 0), (502, "12 34 --", "de", "web", 0)]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows + odd, COLUMNS), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(120))


def test_leaked_benchmark_texts_go_and_all_stages_take_an_empty_table(spark, tmp_path):
    rows = made_up_rows(range(6))
    items = spark.createDataFrame([(1, rows[2][1]), (2, None)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame([*rows, (9, None, None, None, None)], COLUMNS), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4, 5, 9]
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_whole_run_keeps_clean_documents_and_orders_their_tokens(spark, tmp_path):
    rows = made_up_rows(range(40))
    spark.createDataFrame(rows + rows[:5], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[7][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [i for i in range(40) if i != 7]
    assert [r.start for r in found] == [sum(f.n_tokens for f in found[:i]) for i in range(len(found))]
