"""Extracts the main text of web pages with boosted trees over the nodes of their document tree.

Each block element is a node. A model of gradient-boosted trees tells from its text and link density, its
place, its tag and the words in its attributes how likely it holds main text. One choice is then made for
the whole tree: a node is only kept together with everything above it, so no text is kept inside a
dropped menu and no paragraph is lost inside a kept article without its own odds saying so.

The model learns from example pages in many layouts (see :mod:`laudex.llm.layouts`), never from the pages it
judges, so a page's text doesn't depend on the other pages.

Conventions: a null or empty page has the text ``""``. Text without any tag is main text. Repeated rows are
extracted each, and further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudex.llm import boosting
from laudex.llm.common import slices
from laudex.llm.dom import Forest
from laudex.llm.layouts import MARK, example_pages

EXAMPLES = 600


@lru_cache(maxsize=2)
def train_page_model(examples: int = EXAMPLES, seed: int = 0) -> boosting.BoostedTrees:
    """Fit the node model on example pages; their number bounds its time and memory."""
    forest = Forest()
    for page in example_pages(examples, seed):
        forest.add(page)
    marked = np.concatenate([[0], np.cumsum([MARK in text for text in forest.text])])
    length = np.concatenate([[0], np.cumsum([len(text.strip()) for text in forest.text])])
    first, last = np.array(forest.first), np.array(forest.last)
    shown = (length[last] > length[first]) & (np.array(forest.parent) >= 0)
    return boosting.fit(forest.features()[shown], (marked[last] > marked[first])[shown].astype(np.float64))


def _kept(forest: Forest, odds: list[float]) -> list[bool]:
    """The most likely choice in which every kept node's parent is kept too."""
    worth = odds[:]
    for node in range(len(worth) - 1, -1, -1):
        up = forest.parent[node]
        if up >= 0 and worth[node] > 0:
            worth[up] += worth[node]
    kept = []
    for up, value in zip(forest.parent, worth):
        kept.append(up < 0 or kept[up] and value > 0)
    return kept


def main_texts(pages: list[str], model: boosting.BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, one to a line."""
    forest = Forest()
    for page in pages:
        forest.add(page)
    kept = _kept(forest, model.log_odds(forest.features()).tolist())
    texts = []
    for start, end in zip(forest.pages, [*forest.pages[1:], (0, len(forest.text))]):
        blocks: dict[int, list[str]] = {}
        for piece in range(start[1], end[1]):
            if kept[forest.node[piece]]:
                blocks.setdefault(forest.block[piece], []).append(forest.text[piece])
        lines = (" ".join("".join(block).split()) for block in blocks.values())
        texts.append("\n".join(line for line in lines if line))
    return texts


def extract_main_text(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The ``keys`` of every page with its main ``text`` and its length ``n_chars`` in code points."""
    model = pages.sparkSession.sparkContext.broadcast(train_page_model())
    fields = [pages.schema[k] for k in keys]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", text string, n_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1, 1 << 22):
                texts = main_texts([page or "" for page in part.column(part.num_columns - 1).to_pylist()], model.value)
                columns = [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], "text", "n_chars"])

    return pages.select(*keys, F.col(html).alias("_html")).mapInArrow(run, schema)
