"""Detection of benchmark passages in training documents by spaced seeds."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudex.llm.common import scratch_path, slices

_WORDS = re.compile(r"\w+")
_KINDS = (pa.int64(), pa.int32(), pa.int32(), pa.int64())
_LEADING = 18
_PAIRS_AT_ONCE = 1 << 18
_BASE = 0x9E3779B97F4A7C15


@dataclass
class SeedIndex:
    """The seeds of one block of benchmark items."""

    numbers: dict[str, int]
    items: list[tuple[int, np.ndarray]]
    #: All items' words in a row, and for each word its item and its place in that item.
    words: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    #: Per mask: the sorted hashes with the place of each in ``words``.
    seeds: list[tuple[str, np.ndarray, np.ndarray]]
    #: Per mask: the leading hash bits in use, which rule out nearly all windows at once.
    leading: list[np.ndarray]


def seed_masks(min_words: int, similarity: float) -> list[str]:
    """Masks of places to compare (1) or ignore (0), one of which fits into every passage that counts.

    A passage of twice ``min_words`` or more can be cut in two, and one part is at least as similar
    as the whole. So lengths below that are enough. There, ``n`` words with ``e`` of them replaced have
    a run of at least ``(n - e) / (e + 1)`` equal words. Where only evenly spread replacements
    keep the runs that short, these have masks of their own and the others a run of one more.
    """
    replaced = {n: int((1 - similarity) * n + 1e-9) for n in range(min_words, 2 * min_words)}
    runs = {n: -(-(n - e) // (e + 1)) for n, e in replaced.items()}
    run = min(runs.values())
    shortest = {n: e for n, e in replaced.items() if runs[n] == run}
    if any(n - e != run * (e + 1) for n, e in shortest.items()):
        return ["1" * run]
    return ["1" * (run + 1), *("0".join(["1" * run] * (e + 1)) for e in shortest.values())]


def _seed_hashes(words: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """The places of windows whose compared words are all known (not 0), and a hash of those words."""
    compared = [i for i, c in enumerate(mask) if c == "1"]
    n = max(len(words) - len(mask) + 1, 0)
    known = words > 0
    at = np.flatnonzero(np.logical_and.reduce([known[i : i + n] for i in compared]))
    out = np.zeros(len(at), dtype=np.uint64)
    for i in compared:
        out = (out + words[at + i].astype(np.uint64)) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return at, out * np.uint64(_BASE)


def build_index(items: list[tuple[int, str]], min_words: int, similarity: float) -> SeedIndex:
    numbers: dict[str, int] = {}
    coded = [(i, np.array([numbers.setdefault(w, len(numbers) + 1) for w in _WORDS.findall(t.lower())], dtype=np.int64)) for i, t in items]
    # A 0 after each item keeps seeds from reaching into the next one.
    words = np.concatenate([np.zeros(0, np.int64), *[np.append(w, 0) for _, w in coded]])
    sizes = [len(w) + 1 for _, w in coded]
    owner = np.repeat(np.arange(len(coded)), sizes)
    place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])
    seeds, leading = [], []
    for mask in seed_masks(min_words, similarity):
        at, values = _seed_hashes(words, mask)
        order = np.argsort(values, kind="stable")
        seeds.append((mask, values[order], at[order]))
        leading.append(np.zeros(1 << _LEADING, dtype=bool))
        leading[-1][values >> np.uint64(64 - _LEADING)] = True
    return SeedIndex(numbers, coded, words, owner, place, seeds, leading)


def _aligned(doc: np.ndarray, item: np.ndarray, shift: int, similarity: float) -> tuple[int, int, int]:
    """The longest run of a diagonal with enough equal words: start in the item, length, equal words."""
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    equal = doc[low + shift : high + shift] == item[low:high]
    # A run is good enough if its sum of (equal - similarity) is not negative.
    sums = np.append(0.0, np.cumsum(equal - similarity))
    best = np.maximum.accumulate(sums[::-1])[::-1]
    stops = np.searchsorted(-best, -(sums - 1e-9), side="right") - 1
    start = int(np.argmax(stops - np.arange(len(sums))))
    stop = int(stops[start])
    return low + start, stop - start, int(equal[start:stop].sum())


def _promising(doc: np.ndarray, index: SeedIndex, here: np.ndarray, there: np.ndarray, min_words: int, similarity: float) -> np.ndarray:
    """Which seeds have enough equal words around them for a passage of less than twice ``min_words``."""
    equal = np.zeros(len(here), dtype=np.int64)
    for step in range(2 - 2 * min_words, 2 * min_words - 1):
        a, b = here + step, there + step
        inside = (a >= 0) & (a < len(doc)) & (b >= 0) & (b < len(index.words))
        equal += inside & (doc[a * inside] == index.words[b * inside])
    return equal >= similarity * min_words - 1e-9


def find_overlaps(text: str, index: SeedIndex, min_words: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """For each item found in a text: its id, the words of the overlap, those equal, and where it starts."""
    doc = np.array([*map(index.numbers.get, _WORDS.findall(text.lower()), repeat(0))], dtype=np.int64)
    diagonals = set()
    for (mask, values, places), leading in zip(index.seeds, index.leading):
        at, hashes = _seed_hashes(doc, mask)
        likely = np.flatnonzero(leading[hashes >> np.uint64(64 - _LEADING)])
        if not len(likely):
            continue
        at, hashes = at[likely], hashes[likely]
        left, right = (np.searchsorted(values, hashes, side=side) for side in ("left", "right"))
        # Seeds that are common in both the text and the items make many pairs: take them in parts.
        pairs = np.cumsum(right - left)
        start = 0
        while start < len(at):
            stop = max(start + 1, int(np.searchsorted(pairs, (pairs[start - 1] if start else 0) + _PAIRS_AT_ONCE, side="right")))
            sizes = (right - left)[start:stop]
            here = np.repeat(at[start:stop], sizes)
            there = places[np.repeat(left[start:stop] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(here))]
            start = stop
            if len(here):
                fits = _promising(doc, index, here, there, min_words, similarity)
                here, there = here[fits], there[fits]
                diagonals.update(zip(index.owner[there].tolist(), (here - index.place[there]).tolist()))
    best: dict[int, tuple[int, int, int]] = {}
    for item, shift in diagonals:
        start, length, equal = _aligned(doc, index.items[item][1], shift, similarity)
        if length >= min_words:
            best[item] = max(best.get(item, (0, 0, 0)), (length, equal, start + shift))
    return [(index.items[i][0], *found) for i, found in sorted(best.items())]


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 12, similarity: float = 0.8, block_bytes: int = 4 << 20, key: str = "doc_id"
) -> DataFrame:
    """Find documents that hold a passage of a benchmark item, also with some words replaced.

    Returns one row per document row and item found: ``doc_id``, ``item_id``, ``n_words`` (the
    aligned words), ``n_equal`` (those that agree) and ``at`` (the first word in the document).
    A passage counts if at least ``min_words`` words in a row align and the share ``similarity``
    of them agrees. Words are compared in lower case without punctuation. Items of fewer than
    ``min_words`` words are too short to tell a leak from chance and are never reported; nor are
    null and empty texts. ``key`` names another column of whole numbers to return for ``doc_id``.
    Other columns are ignored.

    The items are indexed in blocks of about ``block_bytes``. Where there are several, each one's results
    are written before the next is built, so a large benchmark takes more passes and not more memory.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, item_id long, n_words int, n_equal int, at long"

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast(build_index([tuple(r) for r in rows], min_words, similarity))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1, 8 << 20):
                    hits = [(i.as_py(), *hit) for i, t in zip(*part.columns) for hit in find_overlaps(t.as_py(), shared.value, min_words, similarity)]
                    if hits:
                        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*hits), (part.schema.types[0], *_KINDS))], names=[key, "item_id", "n_words", "n_equal", "at"])

        return docs.where("text is not null").select(key, "text").mapInArrow(run, schema)

    if blocks == 1:
        return search(0)
    path = scratch_path(spark, "overlaps")
    for block in range(blocks):
        search(block).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
