"""Language identification by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.llm.common import slices

UNKNOWN = "und"
#: Number of hashed features.
BINS = 1 << 15
_CHARACTERS_AT_ONCE = 1 << 20
_LETTERS = np.array([chr(c).isalpha() for c in range(128)])


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed two- and three-character n-grams of a lower-cased text.

    ASCII characters other than letters count as blanks.
    """
    counts = np.zeros(BINS, dtype=np.int64)
    text = f" {text.lower()} "
    for at in range(0, len(text), _CHARACTERS_AT_ONCE):
        points = np.frombuffer(text[at : at + _CHARACTERS_AT_ONCE + 2].encode("utf-32-le"), dtype="<u4")
        points = np.where((points < 128) & ~_LETTERS[np.minimum(points, 127)], 32, points).astype(np.uint32)
        pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + points[2:] * np.uint32(0x27D4EB2F)
        for grams in (pairs[:_CHARACTERS_AT_ONCE], triples):
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17), minlength=BINS)
    return counts


@dataclass
class LanguageModel:
    """Weights per feature and language, inverse document frequencies and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf
        return x / (np.linalg.norm(x) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its calibrated probability."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        scores = softmax(self.features(ngram_counts(text)) @ self.weights / self.temperature)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02
) -> np.ndarray:
    """Weights learned by the follow-the-regularised-leader proximal rule with elastic-net penalties.

    ``rows`` hold feature numbers, their values and the class. ``l1`` keeps rare features at zero.
    """
    z, n = np.zeros((BINS, classes)), np.zeros((BINS, classes))
    order = np.random.default_rng(1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(z[at]) - l1, 0)
        return -np.sign(z[at]) * over / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            slope = x[:, None] * error
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha
            z[at] += slope - step * w
            n[at] += slope**2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature, of a fixed grid, with the least log loss on rows not used for the weights.

    The labels are smoothed by one part in ``rows + 2``, so a faultless small sample does not
    lead to certainty.
    """
    if not len(labels):
        return 1.0
    target = np.full(scores.shape, 1 / (len(labels) + 2) / scores.shape[1])
    target[np.arange(len(labels)), labels] += 1 - 1 / (len(labels) + 2)
    grid = np.geomspace(0.01, 10, 80)
    loss = [-(target * np.log(softmax(scores / t) + 1e-300)).sum() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many documents each feature occurs, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BINS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += ngram_counts(text.as_py()) > 0
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["feature", "documents"])

    counts = np.zeros(BINS)
    for row in texts.select("text").mapInArrow(run, "feature long, documents long").groupBy("feature").agg(F.sum("documents").alias("documents")).collect():
        counts[row["feature"]] = row["documents"]
    return counts


def _sampled(labelled: DataFrame, sizes: dict[str, int], sample: int) -> list[tuple[str, bytes, bytes]]:
    """The features of about ``sample`` documents, as many of each language where there are enough."""
    share = sample / len(sizes)
    rate = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, share / n))]), F.col("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [ngram_counts(t.as_py()) for t in batch.column(1)]
            at = [np.flatnonzero(c) for c in counts]
            columns = [batch.column(0), pa.array([a.astype("<u2").tobytes() for a in at]), pa.array([c[a].astype("<i4").tobytes() for c, a in zip(counts, at)])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "at", "n"])

    chosen = labelled.where(F.rand(11) < rate).select("lang", "text")
    return [tuple(r) for r in chosen.mapInArrow(run, "lang string, at binary, n binary").collect()]


def train_language_model(docs: DataFrame, sample: int = 3000) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows where either is null teach nothing.

    Document frequencies are counted over all rows. The weights come from a random sample of
    about ``sample`` rows, drawn evenly over the languages; a fifth of it sets the temperature.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return LanguageModel([], np.zeros(BINS), np.zeros((BINS, 0)))
    languages = list(sizes)
    model = LanguageModel(languages, np.log((1 + sum(sizes.values())) / (1 + _document_frequencies(labelled))) + 0.1, np.zeros((BINS, len(sizes))))
    rows = []
    for lang, at, n in sorted(_sampled(labelled, sizes, sample)):
        at, x = np.frombuffer(at, dtype="<u2").astype(np.int64), np.frombuffer(n, dtype="<i4").astype(float)
        x = x * model.idf[at]
        rows.append((at, x / (np.linalg.norm(x) or 1.0), languages.index(lang)))
    model.weights = train_ftrl([r for i, r in enumerate(rows) if i % 5], len(languages))
    held = rows[::5]
    if held:
        model.temperature = fit_temperature(np.array([x @ model.weights[at] for at, x, _ in held]), np.array([label for *_, label in held]))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, keys: list[Column]) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``keys`` with ``lang_pred`` and ``score``, the calibrated probability of the
    prediction. Null texts, texts without a letter, and all texts under a model that has seen
    no language are ``und`` with score 0. The prediction reads the text alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keys, F.col("text").cast("string").alias("__text"))
    schema = rows.drop("__text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1, 8 << 20):
                found = [shared.value.predict(t.as_py()) for t in part.column(part.num_columns - 1)]
                columns = [*part.columns[:-1], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
