"""Token-id files: ORC stripes of run-length encoded ids, in document order, with offsets."""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laudex.llm.common import slices, utf8

_SCHEMA = "doc_id long, shard int, position long, n_tokens long, tokens array<int>"


ASCII_SPACE = re.compile("[ \t\n\x0b\f\r]+")
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def _is_plain(word: str) -> bool:
    """Whether a word has only letters, which are composed and in lower case."""
    if not word.isalpha():
        return False
    return word.islower() if word.isascii() else word == word.lower() and unicodedata.is_normalized("NFC", word)


class WordEncoder:
    """Encodes texts with a tokenizer that never looks across white space, word by word.

    The ids of each distinct word are kept, up to ``limit`` words, so the tokenizer runs once for
    a word and not once for each of its occurrences. The ids equal those of whole texts for
    tokenizers that compose and lower-case characters, drop white space, keep runs of letters
    apart from other characters and mark the end of each run in its last id. Texts with the
    opening of a special token are encoded whole.
    """

    def __init__(self, path: str, limit: int = 400_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The same vocabulary for lower-case words of letters only, which need no other rules.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<i4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add the ids of new words."""
        simple = [w for w in words if _is_plain(w)]
        other = list(words.difference(simple))
        (joined,) = self.letters.encode_batch_fast([" ".join(simple)], add_special_tokens=False)
        ids = np.array(joined.ids, dtype="<i4")
        stops = (np.flatnonzero(self.ends[ids]) + 1) * 4
        data = ids.tobytes()
        codes = map(data.__getitem__, map(slice, np.append(0, stops[:-1]).tolist(), stops.tolist()))
        self.known.update(zip(simple, codes, strict=True))
        for word, code in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[word] = np.array(code.ids, dtype="<i4").tobytes()

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        if len(self.known) > self.limit:
            self.known.clear()
        new = {word for word in words if word not in self.known}
        # Punctuation at the end of a word is a piece of its own.
        marked = {}
        for word in new:
            if word[-1:] in PUNCTUATION:
                head = word.rstrip(PUNCTUATION)
                if head and (head[-1].isascii() and head[-1].isalnum() or _is_plain(head)):
                    marked[word] = head, word[len(head) :]
        self._learn(new.difference(marked).union(*marked.values()).difference(self.known))
        self.known.update([(word, self.known[head] + self.known[tail]) for word, (head, tail) in marked.items()])
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the UTF-8 ``texts`` in a row, and how many belong to each text."""
        lower, whole = pc.ascii_lower(texts.cast(pa.string())), {}
        odd = np.logical_or.reduce([pc.match_substring(texts, mark).to_numpy(False) for mark in (b"<|", b"\xcc", b"\xcd")])
        if odd.any():
            changed = lower.to_pylist()
            for i in np.flatnonzero(odd).tolist():
                text = texts[i].as_py().decode()
                if "<|" in text:
                    # No other text has a word like the one that stands for this one.
                    changed[i] = f"<|{i}"
                    whole[changed[i]] = self._ids(text)
                else:
                    # Capitals and small letters combine with different marks (U+0300 to U+037F, whose
                    # first byte occurs in no other character), so such words are left as they are.
                    changed[i] = " ".join([w.lower() if w.isascii() else w for w in ASCII_SPACE.split(text)])
            lower = pa.array(changed, pa.string())
        split = pc.ascii_split_whitespace(lower)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        codes = self._look_up([w for w in distinct if w not in whole])
        if whole:
            ids = iter(codes)
            codes = [whole[w] if w in whole else next(ids) for w in distinct]
        size = np.fromiter(map(len, codes), dtype=np.int64, count=len(codes)) // 4
        first, table = np.cumsum(size) - size, np.frombuffer(b"".join(codes), dtype="<i4")
        place = words.indices.to_numpy()
        sizes = size[place]
        ends = np.append(0, np.cumsum(sizes))
        ids = table[np.repeat(first[place] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and Python process, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text and write the ids as ORC files in ascending ``doc_id`` order.

    Each file (a shard) holds one range of ids, sorted. Its stripes store the ids with integer
    run-length encoding, and carry row indexes and a Bloom filter on ``doc_id``, so readers skip
    stripes by range or by id and read the others in parallel. Columns: ``doc_id``, ``shard``,
    ``position`` (ids before the document in its shard), ``n_tokens`` and ``tokens``, which end
    with ``end_id``. Null texts count as empty and hold the end id alone; null ids come first;
    repeated rows are all kept. ``tokenizer`` is the path of a tokenizer file on every machine.
    """
    text = utf8()
    # The text's hash as a second key orders repeated ids and lets a frequent id span shards.
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"))
    ranged = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position = _encoder(tokenizer), 0
        for batch in batches:
            for part in slices(batch, 1, 4 << 20):
                ids, sizes = encoder.encode(part.column(1))
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                before = position + np.cumsum(sizes) - sizes
                position += int(sizes.sum())
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(before), pa.array(sizes), tokens], names=["doc_id", "position", "n_tokens", "tokens"])

    # The shard number is that of the task, which holds one range.
    encoded = ranged.select("doc_id", "text").mapInArrow(run, "doc_id long, position long, n_tokens long, tokens array<int>")
    encoded.select("doc_id", F.spark_partition_id().alias("shard"), "position", "n_tokens", "tokens").write.options(
        **{"orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "orc.row.index.stride": "1000", "compression": "zstd"}
    ).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_tokens` with ``start``, the number of ids before each one."""
    rows = spark.read.schema(_SCHEMA).orc(path)
    # One row for each shard; only the shards' totals are summed in order.
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = totals.select("shard", before.alias("before"))
    return rows.join(F.broadcast(starts), "shard").select("doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "tokens")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*batch.schema.names[:-1], "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
