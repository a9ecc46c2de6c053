"""Main text of web pages: odd markup, held-out layouts, and the stored pages. Small pages are made up for the test."""

import html
import re

import numpy as np

from laudex.llm import layouts, pages
from laudex.llm.dom import Forest


def text_of(*given):
    return pages.main_texts(list(given), pages.train_page_model())


def test_only_the_article_is_kept():
    prose = "It rained all day, and the river rose. Nobody had seen it so high before, not even the miller."
    page = f"""<!doctype html><html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="blog">
      <header class="site-header"><a href="/">Home</a></header><div class="cookie-notice">We use cookies.</div>
      <div class=content><h1>Rain &amp;&nbsp;flood</h1><p>{prose}<p>Second  <b>bold</b>\n part.<br>{prose}
      <div class="ad">Buy boats now!</div></div>
      <div id="comments"><p>First!</p><p>I agree with this.</p></div><footer>Imprint</footer>"""
    assert text_of(page) == [f"Rain & flood\n{prose}\nSecond bold part. {prose}"]


def test_odd_pages():
    assert text_of("", "just text", "<p>", "<nav><a href=x>Home</a></nav>", "a < b & c") == ["", "just text", "", "", "a < b & c"]
    deep = "<div>" * 3000 + "x"
    assert len(text_of(deep, '<a "' * 50_000, "<" * 50_000)) == 3


def test_held_out_layouts():
    right = total = found = 0
    examples = layouts.example_pages(300, seed=7)
    for page, text in zip(examples, text_of(*examples)):
        forest, blocks = Forest(), {}
        forest.add(page)
        for block, piece in zip(forest.block, forest.text):
            blocks[block] = blocks.get(block, "") + piece
        main = {" ".join(b.split()) for b in blocks.values() if layouts.MARK in b}
        lines = set(text.split("\n")) - {""}
        right, total, found = right + len(main & lines), total + len(main), found + len(lines)
    assert right / total > 0.95 and right / found > 0.97


def test_stored_pages_and_nulls(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("page_id", "url", "html")
    odd = spark.createDataFrame([(-1, None, None, "x"), (-1, None, None, "x")], "page_id long, url string, html string, text string")
    rows = pages.extract_main_text(stored.unionByName(odd, allowMissingColumns=True)).collect()
    assert [tuple(r)[2:] for r in rows if r.page_id == -1] == [("", 0)] * 2
    found = {r.page_id: r for r in rows}
    for page in stored.collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = re.split("</?p>|</?h1>", re.sub("</?b>|<br>", "", article))
        lines = [" ".join(html.unescape(b).split()) for b in blocks]
        assert found[page.page_id].text == "\n".join(filter(None, lines))
        assert found[page.page_id].n_chars == len(found[page.page_id].text)
    assert pages.extract_main_text(stored.limit(0)).count() == 0


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(1).random((4000, 3)).astype(np.float32)
    yes = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.3)).astype(float)
    model = pages.boosting.fit(rows[:3000], yes[:3000])
    assert np.mean((model.log_odds(rows[3000:]) > 0) == (yes[3000:] > 0)) > 0.97
