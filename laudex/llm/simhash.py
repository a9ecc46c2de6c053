"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.llm.common import slices, stored, utf8
from laudex.llm.components import connected_components

SEED = 42
#: Fingerprints are counted in four blocks of 16 bits; there are at most 17**4 count vectors.
BLOCKS = 4
_BITS_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned number.

    Words are lower-cased in A-Z only. A bit is 1 if it is set in more than half of the
    shingles' XXH64 hashes, repeats included. A text of fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, _BITS_AT_ONCE):
        part = hashes[at : at + _BITS_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keys: list[str], shingle: int = 3) -> DataFrame:
    """``keys`` and ``fp`` (the fingerprint's 64 bits as a long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, len(keys), 8 << 20):
                values = np.array([fingerprint(t, shingle) for t in part.column(len(keys)).to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keys)], pa.array(values.view(np.int64))], names=[*keys, "fp"])

    rows = docs.select(*keys, utf8().alias("text"))
    return rows.mapInArrow(run, rows.select(*keys, F.lit(0).cast("long").alias("fp")).schema)


def _counts_key(fp: Column) -> list[Column]:
    """Population count of each block of a fingerprint."""
    width = 64 // BLOCKS
    return [F.bit_count(F.shiftrightunsigned(fp, width * i).bitwiseAND(F.lit((1 << width) - 1))).cast("int") for i in range(BLOCKS)]


def _spanning(close: np.ndarray) -> tuple[list[int], list[int]]:
    """Row and column numbers of enough true cells to connect all that the true cells connect."""
    rows, cols = [], []
    owner = np.full(close.shape[1], -1)
    for i in np.flatnonzero(close.any(axis=1)):
        near = np.flatnonzero(close[i])
        new = near[owner[near] < 0]
        known, first = np.unique(owner[near[owner[near] >= 0]], return_index=True)
        joined = near[owner[near] >= 0][first]
        for j in (*new, *joined):
            rows.append(i)
            cols.append(j)
        owner[np.isin(owner, known) & (owner >= 0)] = i
        owner[new] = i
    return rows, cols


def fingerprint_links(distinct: DataFrame, radius: int = 2, tile: int = 1024) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    Takes distinct fingerprints (``fp``). They are packed into tiles of equal population counts,
    taken per block of 16 bits. The counts of two fingerprints within the radius differ by no
    more than the radius in sum, so only such pairs of tiles are compared, by exclusive-or and
    bit count. Large groups of equal counts are split over many tiles. Of each pair of tiles
    only a spanning set of links is returned, so dense groups do not multiply.
    """
    names = [f"c{i}" for i in range(BLOCKS)]
    keyed = distinct.select("fp", *[c.alias(n) for c, n in zip(_counts_key(F.col("fp")), names)])
    # At most 17**4 rows: one for each vector of counts.
    sizes = F.broadcast(keyed.groupBy(*names).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles")))
    packed = stored(
        keyed.join(sizes, names)
        .withColumn("tile", F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int"))
        .groupBy(*names, "tile")
        .agg(F.collect_list("fp").alias("fps")),
        "tiles",
    )
    steps = [s for s in product(range(-radius, radius + 1), repeat=BLOCKS) if sum(map(abs, s)) <= radius and s >= (0,) * BLOCKS]
    moves = F.explode(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(s, names)]) for s in steps])).alias("step")
    reach = packed.select(F.col("fps").alias("left"), F.col("tile").alias("from"), *names, moves).select(
        "left", "from", F.expr(" and ".join(f"step.{n} = 0" for n in names)).alias("same"), *[(F.col(n) + F.col(f"step.{n}")).alias(n) for n in names]
    )
    aimed = reach.join(sizes, names).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = aimed.where("not same or from <= tile").join(packed, [*names, "tile"]).select("left", F.col("fps").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for left, right in zip(batch.column(0), batch.column(1)):
                a, b = left.values.to_numpy(), right.values.to_numpy()
                close = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
                if close.any():
                    i, j = _spanning(close)
                    found_a.append(a[i])
                    found_b.append(b[j])
            a, b = np.concatenate(found_a), np.concatenate(found_b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 2, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per row of ``docs``: the ``keys`` (with ``doc_id`` among them),
    ``fp``, ``component_id``, the smallest ``doc_id`` in the group, and ``root``, a fingerprint that
    only this group has. Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with a null key take part; a group of only such rows has a null id, and groups with
    repeated ids can share one, so ``root`` tells groups apart. Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, list(keys), shingle), "fingerprints")
    least = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(least.select("fp"), radius)).withColumnRenamed("node", "fp")
    linked = least.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    member = linked.join(groups, "root").select("fp", "component_id", "root")
    return prints.join(member, "fp").select(*keys, "fp", "component_id", "root")


def fingerprint_hex(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
