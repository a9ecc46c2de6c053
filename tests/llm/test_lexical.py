"""Lexical search against a plain scoring of every document. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

from laudex.llm import lexical

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, doc_id long"


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain(docs, items, k=20):
    held = [(doc, Counter(words(text))) for doc, text in docs]
    held = [(doc, tf) for doc, tf in held if tf]
    n_docs, n_terms = len(held), sum(sum(tf.values()) for _, tf in held)
    df = Counter(w for _, tf in held for w in tf)
    found = set()
    for item, text in items:
        scores = []
        for doc, tf in held:
            m = 100 - 25 + (25 * sum(tf.values()) * n_docs) // n_terms
            weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) for w in tf}
            score = sum(weight[w] * ((10**9 * tf[w]) // (1000 * tf[w] + 12 * m)) for w in words(text) if w in tf)
            scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return found


def search(spark, docs, items, **options):
    rows = lexical.best_documents(
        spark.createDataFrame([(*d, "x") for d in docs], DOCS), spark.createDataFrame([(*i, 0) for i in items], ITEMS), **options
    )
    return {tuple(r) for r in rows.collect()}


def test_equals_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical, "CELLS", 64)
    pick = random.Random(3)
    vocabulary = ["The", "of", "AND", "été", "Éa", "x1", "42"] + [f"w{i}" for i in range(60)]
    weights = [40, 30, 30, 8, 8, 5, 5] + [1] * 60
    docs = [(i, "-".join(pick.choices(vocabulary, weights, k=pick.choice([1, 3, 20, 60])))) for i in range(300)]
    docs += [(1000 + i, docs[i][1]) for i in range(30)] + [(2000, None), (2001, " ,."), (2002, "the " * 9000 + "w1")]
    items = [(i, " ".join(pick.choices(vocabulary, weights, k=pick.choice([1, 4, 30])))) for i in range(25)]
    items += [(30, None), (31, "?"), (32, "unknown"), (0, items[0][1])]
    expected = plain(docs, items)
    assert search(spark, docs, items) == expected
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", 10)
    assert search(spark, docs, items, k=3) == {row for row in expected if row[1] <= 3}


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")]) == set()
    assert search(spark, [(1, "a")], []) == set()
    assert search(spark, [(1, None)], [(1, "a"), (2, None)]) == set()
