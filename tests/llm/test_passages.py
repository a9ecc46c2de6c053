"""Repeated passages, near duplicates and leaks against brute force, on rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from laudex.llm import decontaminate, simhash, substring
from laudex.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ROWS = "doc_id long, text string, fp string, g string, row string"


def made_up_texts():
    """Random words with shared passages, copies, near copies and odd rows."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "x y", "Ab"]
    some = lambda n: [draw.choice(words) for _ in range(n)]
    passage, base = some(50), some(120)
    texts = [" ".join(some(draw.randint(1, 200))) for _ in range(20)]
    texts += [" ".join(some(20) + passage + some(30)) for _ in range(6)]
    texts += [" ".join(base)] * 3 + [" ".join([*base[:60], "changed", *base[61:]])]
    texts += [None, "", " \n\t ", "one", "a b", "same " * 60, " ".join(some(40)), " ".join(some(20_000))]
    return list(enumerate(texts)) + [(3, texts[3]), (None, "null id"), (None, " ".join(passage))]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named as those that the operators use inside must not disturb them.
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in made_up_texts()], ROWS).repartition(3)


def test_removed_words_match_brute_force(docs):
    texts = [(i, WORD.findall(t or "")) for i, t in made_up_texts()]
    seen = Counter(tuple(w[k : k + 35]) for _, w in texts for k in range(len(w) - 34))
    expected = []
    for i, w in texts:
        gone = {x for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for x in range(k, k + 35)}
        expected.append((str(i), len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = [(str(r.doc_id), r.n_words, sum(s.stop - s.start for s in r.removed), r.text) for r in substring.remove_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert any(n for _, _, n, _ in expected)


def test_removed_runs_are_maximal(docs):
    for row in substring.remove_repeats(docs).collect():
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(docs):
    rows = [(i, plain_fingerprint(t)) for i, t in made_up_texts()]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= 2:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = sorted((str(i), f"{fp:016x}", str(least[g])) for (i, fp), g in zip(rows, group))
    found = simhash.simhash_groups(docs).withColumn("fp", simhash.fingerprint_hex("fp")).collect()
    assert sorted((str(r[0]), r[1], str(r[2])) for r in found) == expected


def test_fingerprint_links_across_split_tiles(spark):
    """Fingerprints that differ in one or two bits, in more than one tile of equal counts."""
    points = {0, *(1 << i for i in range(64)), *(1 << i | 1 << (i + 7) for i in range(57)), (1 << 40) - 1}
    signed = [(int(np.uint64(p).view(np.int64)),) for p in points]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long"), tile=4)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert len(roots) == len(points) - 1 and len(set(roots.values())) == 1


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], ROWS)
    assert substring.remove_repeats(empty).count() == 0
    assert simhash.simhash_groups(empty).count() == 0


def test_leaks_with_replaced_words(spark, docs):
    item = [f"q{i}" for i in range(30)]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    shuffled = random.Random(1).sample(item, 30)
    rows = [(1, "before " + " ".join(item).upper() + ", after"), (2, " ".join(changed)), (3, " ".join(shuffled)), (4, None), (5, ""), (6, " ".join(item[:8])), (1, " ".join(item))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(texts, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_words, r.n_equal, r["at"]) for r in found)[:2] == [(1, 9, 30, 30, 0), (1, 9, 30, 30, 1)]
    assert sorted(r.doc_id for r in found) == [1, 1, 2]
    in_blocks = decontaminate.benchmark_overlaps(texts, benchmark, block_bytes=20).collect()
    assert sorted(map(str, in_blocks)) == sorted(map(str, found))
    assert decontaminate.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_leaks_with_any_words_replaced(spark):
    """Every way to replace a fifth of the words, for all lengths that no shorter passage covers."""
    items = {n: [f"n{n}w{i}" for i in range(n)] for n in range(12, 24)}
    changed = [(n, " ".join("other" if i in gone else w for i, w in enumerate(item))) for n, item in items.items() for gone in combinations(range(n), n // 5)]
    texts = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(changed)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(texts, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_words, r.n_equal) for r in found) == [(i, n, n, n - n // 5) for i, (n, _) in enumerate(changed)]


@pytest.mark.parametrize("min_words, similarity", [(5, 0.6), (6, 0.75), (8, 0.5), (10, 0.9), (9, 1.0)])
def test_seeds_fit_into_every_passage(min_words, similarity):
    masks = decontaminate.seed_masks(min_words, similarity)
    for n in range(min_words, 2 * min_words):
        for gone in combinations(range(n), int((1 - similarity) * n + 1e-9)):
            assert any(all(c == "0" or at + i not in gone for i, c in enumerate(m)) for m in masks for at in range(n - len(m) + 1))
