"""Ranked lexical search: each query text's best documents among all documents, exactly.

A document is a vector with one impact for each of its terms; a query is a vector of term weights. The
score is their inner product. Vectors are searched longest first, in buckets of similar length:

1. A query skips a bucket when its own length times the bucket's greatest can't reach its k-th best score
   so far (the Cauchy-Schwarz inequality).
2. Inside a bucket, the products of the query's rare terms are summed. The frequent terms, which nearly
   every document holds, are bounded by the lengths of both vectors' frequent parts. Documents below the
   k-th best score drop out.
3. The others are scored in full, in 64-bit integers.

Queries are worked off in blocks of bounded size. Documents are cut into terms once for each block and
stored as small vectors of the block's terms; corpus statistics cover all documents.

Conventions: null texts hold no terms. Documents without terms count for nothing. Equal query rows are
one query; queries without terms, and empty tables, give no rows. Repeated documents are ranked each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laudex.llm.common import scratch_path, slices, stored, utf8

#: Maps letters A-Z to lower case and every ASCII character that belongs to no term to a blank.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
#: Texts of one block of queries, in bytes. It bounds what is sent to the tasks.
BLOCK_BYTES = 1 << 22
#: A term in more than this share of the documents is frequent.
FREQUENT = 1 / 16
#: Queries of one block at most, and documents times queries that are compared at once.
BLOCK_QUERIES, CELLS = 4096, 1 << 20

IMPACT_SCALE = 1_000_000_000
SATURATION, LENGTH_SHARE = 12, 25


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(TERM_BYTES).split()


def _blocks(queries: DataFrame, item: str) -> Iterator[list[tuple]]:
    """The distinct queries in blocks of about :data:`BLOCK_BYTES`, one block at a time on the driver."""
    block, size = [], 0
    for key, text in queries.select(item, utf8().alias("text")).distinct().toLocalIterator():
        block.append((key, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES or len(block) == BLOCK_QUERIES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int], doc: str) -> DataFrame:
    """Each document's number of terms ``n``, and the ``vocabulary`` terms it holds with their counts."""
    width = max(1, len(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for part in slices(batch, 1, 1 << 24):
                lengths, held = [], []
                for row, text in enumerate(part.column(1)):
                    words = terms(text.as_py())
                    lengths.append(len(words))
                    known = np.fromiter((t for t in map(number, words) if t is not None), dtype=np.int64)
                    held.append(known + row * width)
                cells, counts = np.unique(np.concatenate(held), return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(part.num_rows + 1) * width), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(cells % width, pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                    ],
                    names=["doc_id", "n", "terms", "counts"],
                )

    kind = docs.schema[doc].dataType.simpleString()
    rows = docs.select(F.col(doc).alias("doc_id"), utf8().alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, counts array<int>").where("n > 0")


def _frequencies(vectors: DataFrame, width: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(width, dtype=np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=width)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["term", "docs"])

    counted = vectors.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    total = np.zeros(width, dtype=np.int64)
    for term, docs in counted.toLocalIterator():
        total[term] = docs
    return total


def _rows_of(lists: pa.Array) -> np.ndarray:
    """For each value of a list column, the row that holds it."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def _impacts(vectors: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """The vectors with an impact for each term and their length, longest first within partitions."""
    kind = vectors.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = [100 - LENGTH_SHARE + (LENGTH_SHARE * n * n_docs) // n_terms for n in batch.column(1).to_pylist()]
            row, counts = _rows_of(batch.column(3)), batch.column(3).flatten().to_numpy().astype(np.int64)
            impact = (IMPACT_SCALE * counts) // (1000 * counts + SATURATION * np.array(share, dtype=np.int64)[row])
            length = np.sqrt(np.bincount(row, impact.astype(np.float64) ** 2, minlength=batch.num_rows))
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
            impacts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impact))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(length), batch.column(2), impacts], names=["doc_id", "length", "terms", "impacts"]
            )

    scored = vectors.where(F.size("terms") > 0).mapInArrow(run, f"doc_id {kind}, length double, terms array<int>, impacts array<long>")
    return scored.sortWithinPartitions(F.desc("length"))


@dataclass
class Queries:
    """A block of queries as weights of terms, split into rare and frequent ones."""

    keys: list
    length: np.ndarray
    frequent_length: np.ndarray
    #: The column of each frequent term in ``frequent``, or -1; and the queries' weights of these terms.
    column: np.ndarray
    frequent: np.ndarray
    #: For each rare term, where its ``(query, weight)`` entries start; one more place closes the last.
    starts: np.ndarray
    query: np.ndarray
    weight: np.ndarray


def _queries(block: list[tuple], vocabulary: dict[bytes, int], held: np.ndarray, n_docs: int) -> Queries:
    weigh = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held]
    common = held > n_docs * FREQUENT
    column = np.where(common, np.cumsum(common) - 1, -1)
    frequent = np.zeros((len(block), int(common.sum())), dtype=np.int64)
    rare, squares = [], np.zeros(len(block))
    for number, (_, text) in enumerate(block):
        for word, times in Counter(terms(text)).items():
            term = vocabulary[word]
            weight = times * weigh[term]
            squares[number] += float(weight) ** 2
            if common[term]:
                frequent[number, column[term]] = weight
            elif weight:
                rare.append((term, number, weight))
    entries = np.array(sorted(rare), dtype=np.int64).reshape(-1, 3)
    starts = np.searchsorted(entries[:, 0], np.arange(len(held) + 1))
    frequent_length = np.sqrt((frequent.astype(np.float64) ** 2).sum(axis=1))
    return Queries([key for key, _ in block], np.sqrt(squares), frequent_length, column, frequent, starts, entries[:, 1], entries[:, 2])


class _Best:
    """Each query's ``k`` best documents so far: highest score first, then smallest id."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.rows = k, np.empty((0, 3), dtype=np.int64)
        #: What a document must reach; only scores above zero count.
        self.least = np.ones(n_queries, dtype=np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, score, doc], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]


def _search_bucket(asked: Queries, best: _Best, longest: float, docs: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
    """Score a bucket's documents for the queries that it can still serve."""
    slack = 1 + 1e-9  # covers the rounding of lengths
    active = np.flatnonzero(asked.length * longest * slack >= best.least)
    if not len(active):
        return
    place = np.full(len(asked.keys), -1)
    place[active] = np.arange(len(active))
    column = asked.column[term]
    rare = np.flatnonzero((column < 0) & (asked.starts[term + 1] > asked.starts[term]))
    times = asked.starts[term[rare] + 1] - asked.starts[term[rare]]
    entry = np.repeat(rare, times)
    listed = np.repeat(asked.starts[term[rare]] - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(len(entry))
    reached = place[asked.query[listed]] >= 0
    entry, listed = entry[reached], listed[reached]
    score = np.zeros((len(docs), len(active)), dtype=np.int64)
    np.add.at(score, (row[entry], place[asked.query[listed]]), impact[entry] * asked.weight[listed])

    common = column >= 0
    dense = np.zeros((len(docs), asked.frequent.shape[1]), dtype=np.int64)
    dense[row[common], column[common]] = impact[common]
    length = np.sqrt((dense.astype(np.float64) ** 2).sum(axis=1))
    bound = score + np.outer(length, asked.frequent_length[active]) * slack
    doc, query = np.nonzero(bound * slack >= best.least[active])
    step = max(1, CELLS // max(1, dense.shape[1]))
    rest = [
        np.einsum("ij,ij->i", dense[doc[i : i + step]], asked.frequent[active[query[i : i + step]]]) for i in range(0, len(doc), step)
    ]
    total = score[doc, query] + (np.concatenate(rest) if rest else 0)
    good = total >= best.least[active[query]]
    best.add(active[query[good]], total[good], docs[doc[good]])


def _search(vectors: DataFrame, asked: Queries, k: int, key_type: str) -> DataFrame:
    """Each partition's best documents for every query: ``query`` (its number), ``item``, ``doc_id`` and ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        best, size = _Best(len(asked.keys), k), k
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                # Buckets start small, so that long vectors soon set a high bar for the others.
                part = batch.slice(start, size)
                row, start = _rows_of(part.column(2)), start + part.num_rows
                size = min(2 * size, max(1, CELLS // len(asked.keys)))
                flat = [part.column(c).flatten().to_numpy() for c in (2, 3)]
                _search_bucket(asked, best, part.column(1)[0].as_py(), part.column(0).to_numpy(), row, *flat)
        query, score, doc = best.rows.T
        keys = pa.array([asked.keys[q] for q in query.tolist()])
        yield pa.RecordBatch.from_arrays([pa.array(query), keys, pa.array(doc), pa.array(score)], names=["query", "item", "doc_id", "score"])

    return vectors.mapInArrow(run, f"query long, item {key_type}, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc: str = "doc_id", item: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores above zero for each query text.

    Returns ``item``, ``rank`` (from 1), ``doc`` (a long) and ``score``; equal scores go by ascending ``doc``.
    A term's weight in a query is its count times ``floor(1000 ln((2N+2) / (2df+1)))``; its impact in a
    document saturates with its count and falls with the document's length.
    """
    spark, key_type = docs.sparkSession, queries.schema[item].dataType.simpleString()
    path, schema = scratch_path(spark, "lexical"), f"{item} {key_type}, rank int, {doc} long, score long"
    found = False
    for block in _blocks(queries, item):
        vocabulary = {word: number for number, word in enumerate(sorted({w for _, text in block for w in terms(text)}))}
        vectors = stored(_vectors(docs, vocabulary, doc), "term-vectors")
        n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not vocabulary or not n_docs:
            continue
        asked = _queries(block, vocabulary, _frequencies(vectors, len(vocabulary)), n_docs)
        best = _search(_impacts(vectors, n_docs, n_terms), asked, k, key_type)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select(F.col("item").alias(item), "rank", F.col("doc_id").alias(doc), "score").write.mode("append").parquet(path)
        found = True
    return spark.read.schema(schema).parquet(path) if found else spark.createDataFrame([], schema)
