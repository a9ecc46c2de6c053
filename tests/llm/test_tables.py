"""URL rules, mixing, licences, token files and top-k search on small made-up rows."""

import os
import random
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest

from laudex.llm import licenses, mixing, tokens, topk, urls
from laudex.llm.common import WORD_PATTERN, scratch_path

RULES = [urls.Rule("allow", "com"), urls.Rule("block", "a.com", "/en/"), urls.Rule("allow", "www.a.com", "/en/x"), urls.Rule("block", "net", "/es/")]


@pytest.mark.parametrize("at_once", [100, 1])
def test_url_rules(spark, at_once):
    cases = [
        ("http://b.com/en/1", "com/", "allow"),
        ("https://A.com/en/1?q=/x", "a.com/en/", "block"),
        ("https://m.a.com/en/", "a.com/en/", "block"),
        ("https://a.com/en", "com/", "allow"),
        ("https://www.a.com/en/xyz#t", "www.a.com/en/x", "allow"),
        ("https://www.a.com/en/y", "a.com/en/", "block"),
        ("http://a.com", None, "allow"),
        ("http://ba.com/en/", "com/", "allow"),
        ("ftp://x.net/es/é", "net/es/", "block"),
        ("x.net/es/", None, "allow"),
        ("", None, "allow"),
        (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, u, "clash") for i, (u, _, _) in enumerate(cases)], "page_id long, url string, rule string")
    found = urls.filter_urls(pages, RULES, rules_at_once=at_once).orderBy("page_id").collect()
    assert [(r.url, r.rule, r.verdict) for r in found] == cases
    assert urls.filter_urls(pages.limit(0), []).count() == 0


def test_mix_reaches_targets(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(0, 30), draw.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(4000, "only one", "tiny"), (4001, None, "none"), (4001, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, keys=("doc_id", "source")).collect()
    assert len(mixed) == len(rows)
    taken, target, size = {}, {}, {}
    for r in mixed:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.taken <= 3 * r["size"]
    # The same shares by hand: cut the sources above three times their size and share again.
    names = [*sorted(s for s in size if s), None]
    weights, left, open_, expected = dict(zip(names, [1, 2, 3] * 3)), sum(size.values()), set(names), {}
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] >= 3 * size[s]}
        if not over:
            break
        expected |= {s: 3 * size[s] for s in over}
        left -= sum(3 * size[s] for s in over)
        open_ -= over
    expected |= share
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 30 for s in names)
    again = mixing.mix_sources(docs.repartition(7), keys=("doc_id", "source")).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_license_lines(spark):
    texts = [
        "Prose here.\nReleased under the MIT license\nMore prose, longer than any notice.",
        "licensed under the apache license version 2.0",
        "A licence is a kind of permit.",
        None,
        "",
        "\n\n",
        "word " * 50_000,
        "All rights reserved.\r\nAll rights reserved.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_lines(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "Apache-2.0"), (7, "all-rights-reserved")]
    assert licenses.license_lines(docs.limit(0)).count() == 0


def test_licenses_in_wrapped_and_running_text(spark):
    """Notices over several lines, within paragraphs and after other words; the holders are made up for the test."""
    gpl, mit, bsd2, bsd3 = (licenses.TEMPLATES[n][-1] for n in ("GPL-3.0", "MIT", "BSD-2-Clause", "BSD-3-Clause"))
    cases = [
        (textwrap.fill(mit, 75), {"MIT"}),
        (mit.splitlines()[0], {"MIT"}),
        ("# " + textwrap.fill(gpl, 72).replace("\n", "\n# "), {"GPL-3.0"}),
        (textwrap.fill(bsd2, 75), {"BSD-2-Clause"}),
        (textwrap.fill(bsd3.replace("the copyright holder nor", "Example Ltd. nor"), 75), {"BSD-3-Clause"}),
        ("Copyright 2023 Example Ltd. All rights reserved.", {"all-rights-reserved"}),
        ("The tool is small. It is licensed under the Apache License, Version 2.0. Have fun with it, and write to us.", {"Apache-2.0"}),
        ("Licensed under the Apache License, Version 1.1.", set()),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", {"CC-BY-NC-4.0"}),
    ]
    found = licenses.license_lines(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(cases))] == [names for _, names in cases]
    assert next(r.line for r in found if r.doc_id == 6) == "licensed under the Apache License, Version 2.0."


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's a test, A.B. x,", None, "", "É é́ Σας. ΑΣ, İ. ǅ", "<|endoftext|> and <|ENDOFTEXT|>", "a\x00b c\x1cd .. ,, ,x", "don't 'll 12.5 ½ 日本語。", "long words " * 20_000]
    rows = [(10 - i, t) for i, t in enumerate(texts)] + [(10, texts[0])]
    target = scratch_path(spark, "token-test")
    tokens.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, target)
    read = tokens.read_tokens(spark, target)
    whole, start, plain = [], 0, Tokenizer.from_file(path)
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        whole.append((i, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, read.collect())) == whole
    sums = sorted(map(tuple, tokens.with_checksum(read).collect()))
    assert sums == [(i, s, n, zlib.crc32(np.array(ids, "<u4").tobytes())) for i, s, n, ids in whole]


def test_top_k_matches_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[i % 12] + draw.normal(size=8) * 0.05).tolist() for i in range(3000)]
    rows = list(enumerate(vectors)) + [(i, vectors[0]) for i in range(3000, 3400)] + [(100, vectors[5])]
    odd = [(3500, None), (3600, [1.0, None]), (3700, [float("nan")] * 8), (3800, [float("inf")] * 8), (3900, []), (4000, [1.0, 2.0]), (None, vectors[1])]
    found = topk.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3), every=100)
    ids, whole = np.array([i for i, _ in rows]), np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    expected = []
    for q in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[q]
        best = [x for x in np.lexsort((ids, -scores)) if x != q][:5]
        expected += [(int(ids[q]), rank, int(ids[x]), int(scores[x])) for rank, x in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert found.limit(0).count() == 0


def test_words_are_cut_at_ascii_blanks_only():
    assert WORD_PATTERN == r"[^\x20\x09-\x0D]+"


def test_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, draw = Tokenizer.from_file(path), random.Random(2)
    signs = "JHTWYjtaeé.,'<|>#%12 \n\t »…ßİΣσ日\x1ḉ̸̱̌̈"
    texts = ["".join(draw.choices(signs, k=draw.randrange(14))) for _ in range(5000)] + ["a <|endoftext|> B", "<|3"]
    ids, sizes = tokens.WordEncoder(path, limit=2000).encode(pa.array([t.encode() for t in texts], pa.binary()))
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert found.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_top_k_takes_large_components_and_refuses_scores_beyond_a_long(spark):
    kind = "vec_id long, embedding array<double>"
    rows = [(0, [1e7, 1.0]), (1, [1e7, 0.0]), (2, [-1e7, 3.0])]
    found = topk.nearest(spark.createDataFrame(rows, kind), every=50).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 10**14 * 65536), (0, 2, 2, (-(10**14) + 3) * 65536)]
    with pytest.raises(Exception, match="too large"):
        topk.nearest(spark.createDataFrame([(0, [1e12]), (1, [1e12])], kind), every=50).collect()
    with pytest.raises(Exception, match="too large"):
        topk.nearest(spark.createDataFrame([(0, [1e200]), (1, [1.0])], kind), every=50).collect()
