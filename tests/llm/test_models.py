"""Language and quality models on invented text, with held-out rows."""

import random

from pyspark.sql import functions as F

from laudex.llm import language, quality

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "en", "ung", "ich"], "cc": ["é", "eau", "oi", "que"]}


def invented(lang, draw, n=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


def test_language_on_held_out_rows(spark):
    draw = random.Random(4)
    rows = [(i, invented(lang, draw), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "no label", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id % 5 != 0 or doc_id >= 900"), sample=120)
    odd = [(1000, None, ""), (1001, "", ""), (1002, "12 ... 7", ""), (1003, invented("cc", draw, 300_000), "cc")]
    tried = spark.createDataFrame([r for r in rows if r[0] % 5 == 0] + odd, docs.schema)
    found = {r.doc_id: r for r in language.identify_language(tried, model, [F.col("doc_id"), F.col("lang")]).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    known = [r for r in found.values() if r.lang]
    assert sum(r.lang_pred == r.lang for r in known) >= 0.95 * len(known)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    assert language.identify_language(docs, model, [F.col("doc_id")]).first().lang_pred == "und"


def test_quality_finds_damaged_text(spark):
    """Clean invented text against text with symbols, shouting or one word over and over."""
    draw = random.Random(5)
    damage = (lambda t: t.replace(" ", "$$$ "), lambda t: t.upper().replace(" ", "!! "), lambda t: (t.split()[0] + " ") * 60)
    rows = []
    for i in range(300):
        text = ". ".join(invented("aa", draw, 12).capitalize() for _ in range(6))
        rows.append((i, damage[i // 10 % 3](text) if i % 10 == 0 else text))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "short text")], "doc_id long, text string")
    found = {r.doc_id: r for r in quality.score_quality(docs, quality.train_quality_model(docs, sample=300)).collect()}
    assert len(found) == len(rows) + 3
    assert found[900].score == found[901].score == 0
    right = sum(found[i].keep == (i % 10 != 0) for i in range(300))
    assert right >= 290


def test_quality_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality.score_quality(empty, quality.train_quality_model(empty)).count() == 0
