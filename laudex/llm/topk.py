"""Exact nearest vectors by inner product, with cover trees over queries and data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudex.llm.common import stored

#: Vectors in one tree, and in a node that is not divided further.
TREE, LEAF = 2048, 48


@dataclass
class CoverNode:
    """Points within ``radius`` of a centre, which is one of them."""

    centre: np.ndarray
    norm: float
    radius: float
    points: np.ndarray
    children: list[CoverNode] = field(default_factory=list)


def build_cover_tree(vectors: np.ndarray) -> CoverNode:
    """A tree in which the centres below a node are further apart than half of its radius.

    Every point lies within half of the node's radius of one of them; nodes of few or equal
    points are leaves.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)

    def distances(i: int, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squares[i] + squares[points] - 2 * (vectors[points] @ vectors[i]), 0))

    def node(centre: int, points: np.ndarray, away: np.ndarray) -> CoverNode:
        made = CoverNode(vectors[centre], float(np.sqrt(squares[centre])), float(away.max()), points)
        if len(points) <= LEAF or made.radius == 0:
            return made
        reach, rest, next_centre = made.radius / 2, points, centre
        groups = []
        while len(rest):
            away = distances(next_centre, rest)
            near = away <= reach
            near[rest == next_centre] = True
            groups.append((next_centre, rest[near], away[near]))
            rest = rest[~near]
            next_centre = rest[0] if len(rest) else -1
        # Far-apart points make single groups; those stay together as leaves around one centre.
        single = np.array([g[0] for g in groups if len(g[1]) == 1], dtype=np.int64)
        made.children = [node(*g) for g in groups if len(g[1]) > 1]
        for at in range(0, len(single), LEAF):
            part = single[at : at + LEAF]
            made.children.append(CoverNode(vectors[part[0]], float(np.sqrt(squares[part[0]])), float(distances(part[0], part).max()), part))
        return made

    everything = np.arange(len(vectors))
    return node(0, everything, distances(0, everything))


class BestScores:
    """The k best scores so far for each query, with ties to the smaller id, then row."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.found: list[np.ndarray] = [np.empty((0, 3), dtype=np.int64)] * queries
        self.worst = np.full(queries, -np.inf)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        rows = np.concatenate([self.found[query], np.stack([scores, ids, rows], axis=1)])
        best = rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))[: self.k]]
        self.found[query] = best
        if len(best) == self.k:
            self.worst[query] = best[-1, 0]


@dataclass
class Block:
    """Whole-number vectors with their ids, row numbers and tree."""

    ids: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray
    tree: CoverNode


def make_block(ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> Block:
    return Block(ids, rows, vectors, build_cover_tree(vectors.astype(float)))


def _longs(scores: np.ndarray) -> np.ndarray:
    try:
        return scores.astype(np.int64)
    except OverflowError:
        raise OverflowError("an inner product is too large for a 64-bit score") from None


def search(queries: Block, data: Block, best: BestScores) -> None:
    """Compare two trees, leaving out pairs of nodes that cannot better any query in the group.

    A product of points in two nodes is at most the product of the centres plus what the radii
    add: ``q.p + |q| r_p + |p| r_q + r_q r_p``.
    """
    # Whole numbers below 2**53 are exact as floats, which multiply much faster. Python's own whole
    # numbers have no limit; a score that is wanted but doesn't fit a long stops the search.
    largest = float(np.abs(queries.vectors).max(initial=0)) * float(np.abs(data.vectors).max(initial=0)) * max(1, data.vectors.shape[1])
    exact = float if largest < 2**52 else np.int64 if largest < 2**62 else object
    left, right = queries.vectors.astype(exact), data.vectors.astype(exact)

    def bound(q: CoverNode, p: CoverNode) -> float:
        top = q.centre @ p.centre + q.norm * p.radius + p.norm * q.radius + q.radius * p.radius
        return top + 1e-9 * (1 + (q.norm + q.radius) * (p.norm + p.radius))

    stack = [(bound(queries.tree, data.tree), queries.tree, data.tree)]
    while stack:
        top, q, p = stack.pop()
        # A product equal to the worst one can still win by its id.
        if top < best.worst[q.points].min():
            continue
        if not q.children and not p.children:
            scores = left[q.points] @ right[p.points].T
            own = queries.rows[q.points][:, None] == data.rows[p.points][None, :]
            for i, query in enumerate(q.points):
                fits = np.flatnonzero((scores[i] >= best.worst[query]) & ~own[i])
                if len(fits):
                    at = p.points[fits]
                    best.add(query, _longs(scores[i, fits]), data.ids[at], data.rows[at])
            continue
        if q.children and (not p.children or q.radius >= p.radius):
            pairs = [(bound(child, p), child, p) for child in q.children]
        else:
            pairs = [(bound(q, child), q, child) for child in p.children]
        stack += sorted(pairs, key=lambda x: x[0])


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``row`` and ``v``: each component times ``scale``, rounded down, as a long.

    Vectors that are null or hold a component that is null or not finite are left out. A finite
    component that doesn't fit a long after scaling is an error.
    """

    def whole(x: Column) -> Column:
        product = x.cast("double") * scale
        return F.when(F.abs(product) < 2.0**63, F.floor(product)).otherwise(F.raise_error(F.lit("a vector's component is too large")).cast("long"))

    scaled = F.transform("embedding", whole)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return table.where(F.col("embedding").isNotNull()).where(usable).select("vec_id", F.monotonically_increasing_id().alias("row"), scaled.alias("v"))


def _blocks(ids: np.ndarray, rows: np.ndarray, lists: pa.ListArray) -> Iterator[Block]:
    """Trees over runs of vectors of one length."""
    values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    sizes = np.diff(ends)
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        for at in range(0, len(chosen), TREE):
            part = chosen[at : at + TREE]
            yield make_block(ids[part], rows[part], values[ends[part][:, None] + np.arange(size)])


def nearest(table: DataFrame, every: int, k: int = 5, queries_at_once: int = 50_000) -> DataFrame:
    """The ``k`` largest inner products with other rows, for each row whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. A
    query with fewer candidates has fewer rows. Only vectors of the query's length are
    candidates. Repeated rows are rows of their own: each can be a query, and find the other.
    Rows without an id are neither query nor candidate. Other columns are ignored.

    At most about ``queries_at_once`` queries are broadcast at a time, as cover trees. Each task
    builds trees over its rows and keeps ``k`` rows for each query, which are then merged.
    """
    spark = table.sparkSession
    rows = stored(whole_vectors(table.where("vec_id is not null")), "vectors")
    queries = rows.where(F.col("vec_id") % every == 0)
    turns = queries.count() // queries_at_once + 1

    def found(turn: int) -> DataFrame:
        mine = queries.where(F.pmod(F.xxhash64("row"), F.lit(turns)) == turn).toArrow().combine_chunks()
        batches = mine.to_batches()
        blocks = [b for x in batches for b in _blocks(x.column(0).to_numpy(), x.column(1).to_numpy(), x.column(2))]
        shared = spark.sparkContext.broadcast(blocks)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [BestScores(len(q.ids), k) for q in shared.value]
            for batch in batches:
                for data in _blocks(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)):
                    for q, scores in zip(shared.value, best):
                        if q.vectors.shape[1] == data.vectors.shape[1]:
                            search(q, data, scores)
            for q, scores in zip(shared.value, best):
                sizes = [len(f) for f in scores.found]
                hits = np.concatenate(scores.found)
                columns = [np.repeat(q.ids, sizes), np.repeat(q.rows, sizes), hits[:, 1], hits[:, 2], hits[:, 0]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "query_row", "vec_id", "row", "score"])

        return rows.mapInArrow(run, "query_id long, query_row long, vec_id long, row long, score long")

    out = found(0)
    for turn in range(1, turns):
        out = out.unionByName(found(turn))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
