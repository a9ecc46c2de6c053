"""Removal of long word passages that repeat anywhere in a document table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudex.llm.common import utf8

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(n: int, base: np.uint64) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _scrambled(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one output for each input)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit polynomial hash of every word of a UTF-8 text, in order."""
    raw = np.frombuffer(text, dtype=np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    # Number the bytes of each word from 0, so that equal words have equal sums.
    sizes = ends - starts
    inside = raw[~_SPACE[raw]]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(inside)) - np.repeat(first, sizes)
    powers = _powers(int(sizes.max()), _BASE)
    return _scrambled(np.add.reduceat(_BYTE[inside] * powers[place], first) + sizes.astype(np.uint64))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash of every window of ``width`` words, by the place of its first word."""
    n = len(words)
    if n < width:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * _powers(n, _BASE), out=sums[1:])
    return _scrambled((sums[width:] - sums[:-width]) * _powers(n - width + 1, _INVERSE))


def _in_order(docs: pa.Table) -> pa.Table:
    """The rows of a group in an order that depends on their content alone."""
    return docs.take(pc.sort_indices(docs, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]))


def _sent(docs: pa.Table, width: int, lead: int) -> pa.Table:
    """The window hashes of a group of documents, cut up by their leading bytes.

    A hash found more than twice in the group is sent twice; its other places are already known
    to repeat and travel without a hash.
    """
    group = docs.column("g")[0].as_py()
    hashes, places, at = [], [], 0
    for text in _in_order(docs).column("text"):
        words = word_hashes(text.as_py())
        found = window_hashes(words, width)
        hashes.append(found)
        places.append(np.arange(at, at + len(found), dtype=np.uint32))
        at += len(words)
    values, places = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(values, kind="stable")
    values, places = values[order], places[order]
    third = np.zeros(len(values), dtype=bool)
    third[2:] = values[2:] == values[:-2]
    known = np.sort(places[third])
    values, places = values[~third], places[~third]
    # Sorted hashes are already in order of their leading bytes; places rise within each bucket.
    bucket = (values >> np.uint64(64 - 8 * lead)).astype(np.int64)
    order = np.lexsort((places, bucket))
    values, places, bucket = values[order], places[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = np.append(cuts, len(values))
    rest = np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, lead:])
    columns = [
        pa.array(np.append(bucket[cuts], group % 256 ** lead)),
        pa.array(np.full(len(cuts) + 1, group)),
        _binary([places.astype("<u2"), known.astype("<u2")], np.append(ends, len(values) + len(known)) * 2),
        _binary([(places >> 16).astype("<u2"), (known >> 16).astype("<u2")], np.append(ends, len(values) + len(known)) * 2),
        _binary([rest], np.append(ends, len(values)) * (8 - lead)),
    ]
    return pa.Table.from_arrays(columns, names=_SENT)


_SENT = ["bucket", "g", "low", "high", "hash"]


def _binary(parts: list[np.ndarray], offsets: np.ndarray) -> pa.Array:
    """A binary column whose values are cut from ``parts`` at ``offsets``."""
    data = b"".join(p.tobytes() for p in parts)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data)])


def _joined(column: pa.ChunkedArray) -> bytes:
    return b"".join(column.to_pylist())


def _places(rows: pa.Table) -> np.ndarray:
    low, high = (np.frombuffer(_joined(rows.column(c)), dtype="<u2") for c in ("low", "high"))
    return low + (high.astype(np.uint32) << 16)


def _repeated(rows: pa.Table, lead: int) -> pa.Table:
    """Of the windows in one bucket, the places of those that occur more than once."""
    sizes = pc.binary_length(rows.column("low")).to_numpy() // 2
    hashed = pc.binary_length(rows.column("hash")).to_numpy() // (8 - lead)
    places, owner = _places(rows), np.repeat(np.arange(len(sizes)), sizes)
    again = np.ones(len(places), dtype=bool)
    has_hash = np.repeat(hashed > 0, sizes)
    rest = np.frombuffer(_joined(rows.column("hash")), dtype=np.uint8).reshape(-1, 8 - lead)
    full = np.zeros((len(rest), 8), dtype=np.uint8)
    full[:, lead:] = rest
    values = full.view(">u8").ravel().astype(np.uint64)
    order = np.argsort(values, kind="stable")
    same = np.diff(values[order]) == 0
    twice = np.zeros(len(values), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    again[has_hash] = twice
    kept = places[again]
    offsets = np.append(0, np.cumsum(np.bincount(owner[again], minlength=len(sizes)))) * 2
    out = pa.Table.from_arrays(
        [pa.array(rows.column("g").to_numpy()), _binary([kept.astype("<u2")], offsets), _binary([(kept >> 16).astype("<u2")], offsets)],
        names=["g", "low", "high"],
    )
    return out.filter(pc.greater(pc.binary_length(out.column("low")), 0))


def _cleaned(docs: pa.Table, found: pa.Table, width: int) -> pa.Table:
    """The documents of a group without the words that repeated windows cover."""
    docs, places = _in_order(docs), np.sort(_places(found))
    at, texts, words_n, removed = 0, [], [], []
    for text in docs.column("text"):
        words = text.as_py().split()
        here = places[np.searchsorted(places, at) : np.searchsorted(places, at + len(words))].astype(np.int64) - at
        at += len(words)
        spans = []
        if len(here):
            gap = np.flatnonzero(np.diff(here) > width)
            spans = list(zip(here[np.append(0, gap + 1)].tolist(), (here[np.append(gap, len(here) - 1)] + width).tolist()))
            for start, stop in reversed(spans):
                del words[start:stop]
        words_n.append(len(words) + sum(b - a for a, b in spans))
        removed.append([{"start": a, "stop": b} for a, b in spans])
        texts.append(b" ".join(words))
    return pa.Table.from_arrays(
        [docs.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words_n, pa.int64()), pa.array(removed, _SPANS)],
        names=["doc_id", "text", "n_words", "removed"],
    )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeats(docs: DataFrame, width: int = 35, group_bytes: int = 8 << 20) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also starts anywhere else.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` (the kept words, joined by one
    blank), ``n_words`` (before removal) and ``removed`` (the maximal removed runs of words, as
    ``start`` and ``stop``). Windows are judged on the input. Null and empty texts have no words.
    Repeated rows are copies of each other. Other columns of ``docs`` are ignored.

    The documents are dealt into groups of about ``group_bytes``. Each group hashes all its
    windows and sends the 64-bit hashes to buckets by their leading bytes, at most two of each
    hash, so a passage in very many documents does not load its bucket. The buckets send back
    the places of repeated windows. The same shuffled documents serve the first and the last
    step. Two different windows share a hash about once in 10**19 pairs.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(4 * tasks, size // group_bytes + 1)
    # A bucket number is 1 byte for up to some 10**9 windows, and one more for 256 times as many.
    lead = 1
    while size >> (32 + 8 * lead - 8) and lead < 4:
        lead += 1
    text = utf8()
    dealt = docs.select("doc_id", text.alias("text"), F.pmod(F.xxhash64("doc_id", text), F.lit(groups)).alias("g"))
    sent = dealt.groupBy("g").applyInArrow(lambda t: _sent(t, width, lead), "bucket long, g long, low binary, high binary, hash binary")
    found = sent.groupBy("bucket").applyInArrow(lambda t: _repeated(t, lead), "g long, low binary, high binary")
    schema = "doc_id long, text string, n_words long, removed array<struct<start: long, stop: long>>"
    return dealt.groupBy("g").cogroup(found.groupBy("g")).applyInArrow(lambda d, f: _cleaned(d, f, width), schema)
