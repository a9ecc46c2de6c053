"""Reads CSV files of any size and layout into report rows, many tasks to a file.

A quoted text may hold line breaks, so where a record starts depends on everything before it. Spark's text
reader cuts files into blocks and lines wherever it likes. Each task follows its block's lines once, both as if no
quoted text was open before the block and as if one was. Within a few records the two readings agree, and from
there on records are put together on the spot. With one row for each block, chained over the file, it is known which
reading holds; only the lines at the edges of blocks are then gathered into records.

Columns are found by their names in the header of each file. Records that don't fit their header are set aside
with their text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laudex import session
from laudex.sources.csv_text import is_whole, record_fields, record_values
from laudex.sources.sinks import materialize_once
from laudex.sources.tables import ID_COL, REPORT_COLUMNS, TEXT_COL

_OPEN = r'"(?:[^"]++|"")*+'
# A complete field. A quote opens a text only at the start of a field; elsewhere it is a character.
_FIELD = rf'(?:{_OPEN}"[^,]*+|[^",][^,]*+|)'
#: Lines that leave a quoted text open, if none was open before them, and if one was.
OPEN_AFTER_CLOSED = re.compile(rf"(?:{_FIELD},)*+{_OPEN}")
OPEN_AFTER_OPEN = re.compile(rf'(?:[^"]++|"")*+(?:"[^,]*+,(?:{_FIELD},)*+{_OPEN})?+')

#: A record or a part of one. ``start_*`` is the line of the block at which its record starts, and ``open_*`` whether a quoted
#: text is open after it, if none was open before the block (``closed``) and if one was (``open``).
_PIECES = (
    "arquivo string, block long, line long, value string, whole boolean, "
    "start_closed long, start_open long, open_closed boolean, open_open boolean"
)


@dataclass(frozen=True)
class CsvLoad:
    """Report rows (``arquivo``, the report columns, then all others), and what could not be loaded.

    ``damaged`` holds ``arquivo``, ``registro`` (the record's text) and ``problema``; ``refused`` holds ``arquivo``
    and ``falta``, the required columns that a file lacks. Such a file gives no rows.
    """

    rows: DataFrame
    damaged: DataFrame
    refused: DataFrame


def _is_open(line: str, before: bool) -> bool:
    """Whether a quoted text is open after a line, given whether one was open before it."""
    if '"' not in line:
        return before
    return bool((OPEN_AFTER_OPEN if before else OPEN_AFTER_CLOSED).fullmatch(line))


class _Block:
    """Follows the lines of one block in both readings, and gives its pieces in order."""

    def __init__(self, file: str, block: int):
        self.file, self.block, self.line = file, block, 0
        self.closed, self.open = False, True  # whether a text is open now, in each reading
        self.start_closed = self.start_open = None
        self.parts: list[str] = []
        self.first, self.whole = 0, False

    def _piece(self, first: int, value: str, whole: bool) -> tuple:
        return self.file, self.block, first, value, whole, self.start_closed, self.start_open, self.closed, self.open

    def add(self, lines: list[str]) -> Iterator[tuple]:
        for line in lines:
            at, self.line = self.line, self.line + 1
            if at == self.block == 0:
                line = line.removeprefix("\ufeff")
            if self.closed != self.open:
                self.start_closed = self.start_closed if self.closed else at
                self.start_open = self.start_open if self.open else at
                self.closed, self.open = _is_open(line, self.closed), _is_open(line, self.open)
                yield self._piece(at, line, False)
                continue
            if not self.closed:
                if line in ("", "\r"):
                    continue
                self.start_closed = self.start_open = at
            if not self.parts:
                self.first, self.whole = at, not self.closed
            self.parts.append(line)
            self.closed = self.open = _is_open(line, self.closed)
            if not self.closed:
                yield from self.end(self.whole)

    def end(self, whole: bool = False) -> Iterator[tuple]:
        if self.parts:
            yield self._piece(self.first, "\n".join(self.parts), whole)
            self.parts = []


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in the order of their files to :data:`_PIECES`."""
    names = [c.split()[0] for c in _PIECES.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
    schema = pa.schema(list(zip(names, types)))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)], schema=schema)

    now = None
    for batch in batches:
        files, blocks, values = batch.columns
        ends = sorted({e for column in (files, blocks) for e in pc.run_end_encode(column).run_ends.to_pylist()})
        rows: list[tuple] = []
        for begin, end in zip([0, *ends], ends):
            file, block = files[begin].as_py(), blocks[begin].as_py()
            if now is None or (now.file, now.block) != (file, block):
                rows += now.end() if now else ()
                now = _Block(file, block)
            rows += now.add(values.slice(begin, end - begin).to_pylist())
        yield table(rows)
    if now:
        yield table(list(now.end()))


def _chained(pieces: DataFrame) -> DataFrame:
    """For each block, whether a quoted text is open before it (``opened``), and the last record start before it (``carried``).

    A block either settles whether a text is open after it whatever came before, or keeps it, or turns it round. So
    what counts is the last block that settled it, and whether the turns since then are odd.
    """
    ends = [F.max_by(c, "line").alias(c) for c in ("open_closed", "open_open")]
    blocks = pieces.groupBy("arquivo", "block").agg(*ends, F.max("start_closed").alias("start_closed"), F.max("start_open").alias("start_open"))
    before = Window.partitionBy("arquivo").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.col("open_closed") & ~F.col("open_open")).cast("int")
    blocks = blocks.withColumn("_odd", F.coalesce(F.sum(turn).over(before), F.lit(0)) % 2 == 1)
    settled = F.when(F.col("open_closed") == F.col("open_open"), F.col("open_closed") != F.col("_odd"))
    blocks = blocks.withColumn("_settled", settled)
    opened = F.coalesce(F.last("_settled", ignorenulls=True).over(before), F.lit(False)) != F.col("_odd")
    blocks = blocks.withColumn("opened", opened).withColumn("_start", _start())
    return blocks.select("arquivo", "block", "opened", F.last("_start", ignorenulls=True).over(before).alias("carried"))


def _start() -> Column:
    """Where the record of a piece starts, if in its own block."""
    line = F.when(F.col("opened"), F.col("start_open")).otherwise(F.col("start_closed"))
    return F.when(line.isNotNull(), F.struct("block", line.alias("line")))


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of CSV files as text: ``arquivo``, ``_first`` (true for a file's header) and ``registro``.

    Empty lines are skipped, and a byte-order mark is dropped. Line breaks within quoted texts are kept as they are.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("_metadata.file_path", "_metadata.file_block_start", "value")
    # Tiny blocks share tasks, which else leave as many tiny files. Written once: another cut would make other pieces.
    lines = lines.coalesce(8 * spark.sparkContext.defaultParallelism)
    pieces = materialize_once(lines.mapInArrow(_pieces, _PIECES), f"{session.work_path(spark, 'csv_lines')}/{uuid.uuid4().hex}")
    whole = pieces.where("whole").select("arquivo", F.struct("block", "line").alias("start"), "value")
    edges = pieces.where("not whole").join(_chained(pieces), ["arquivo", "block"])
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    edges = edges.groupBy("arquivo", F.coalesce(_start(), "carried").alias("start")).agg(parts.alias("parts"))
    edges = edges.select("arquivo", "start", F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("value"))
    records = whole.unionByName(edges).select("arquivo", "start", F.regexp_replace("value", "\r$", "").alias("registro")).where("registro <> ''")
    records = materialize_once(records, f"{session.work_path(spark, 'csv_records')}/{uuid.uuid4().hex}")
    # One short row for each file.
    heads = F.broadcast(records.groupBy("arquivo").agg(F.min("start").alias("head")))
    return records.join(heads, "arquivo").select("arquivo", (F.col("start") == F.col("head")).alias("_first"), "registro")


def load_csv(spark: SparkSession, path: str | list[str], required: tuple[str, ...] = (ID_COL, TEXT_COL)) -> CsvLoad:
    """Load CSV files whose headers name the columns, in any order; only the ``required`` ones must be there.

    All values are texts, exactly as written; an empty field is null unless quoted. Report columns that a
    file lacks are null, and so are the further columns of other files.
    """
    records = read_records(spark, path)
    # Only headers are cut here: without the condition, a filter on the names would cut every record first.
    header = F.when(F.col("_first"), record_values(F.col("registro")))
    headers = records.where("_first").select("arquivo", header.alias("header"))
    missing = F.array_except(F.array(*map(F.lit, required)), F.col("header"))
    refused = headers.select("arquivo", missing.alias("falta")).where(F.size("falta") > 0)
    # One short row for each column name that any file has.
    named = headers.where(F.size(missing) == 0)
    names = [r[0] for r in named.select(F.explode("header").alias("c")).where("c is not null").distinct().orderBy("c").collect()]
    body = records.where("not _first").join(F.broadcast(named), "arquivo")
    problem = F.when(~is_whole(F.col("registro")), "aspas fora do lugar").when(
        F.size(record_fields(F.col("registro"))) != F.size("header"), "número de campos diferente do cabeçalho"
    )
    body = body.withColumn("problema", problem)
    damaged = body.where("problema is not null").select("arquivo", "registro", "problema")
    rows = body.where("problema is null").select("arquivo", "header", record_values(F.col("registro")).alias("values"))

    def pick(name: str) -> Column:
        place = F.array_position("header", F.lit(name)).cast("int")
        return F.when(place > 0, F.try_element_at("values", F.nullif(place, F.lit(0)))).alias(name)

    others = [n for n in names if n not in REPORT_COLUMNS]
    return CsvLoad(rows.select("arquivo", *map(pick, REPORT_COLUMNS), *map(pick, others)), damaged, refused)
