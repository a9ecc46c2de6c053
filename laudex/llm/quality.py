"""Document quality from overlapping heuristic labellers, without hand-made labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudex.llm.common import slices

GOOD, BAD, ABSTAIN = 1, 0, 2
BINS = 1 << 14
_AT_ONCE = 1 << 20
_UPPER, _LOWER, _DIGIT, _SPACE = (np.array([getattr(chr(c), test)() for c in range(128)]) for test in ("isupper", "islower", "isdigit", "isspace"))
_MARKS = ".,;:?'\"()-"
_PLAIN = np.isin(np.arange(128), [ord(c) for c in _MARKS])


@dataclass(frozen=True)
class TextFigures:
    """What the labellers look at."""

    words: int
    symbols: float  # share of characters that are neither letters, digits, blanks nor plain punctuation
    capitals: float  # share of capitals among ASCII letters
    digits: float
    variety: float  # distinct words to words, for the words of one stretch of text
    common: float  # share of the most frequent word
    mean_word: float
    repeated_lines: float
    noisy_words: float  # share of words that end in a symbol
    echoes: float  # share of words equal to the one before
    shouting: float  # share of words of 2 letters or more without a small letter


def text_figures(text: str) -> TextFigures:
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    totals = np.zeros(5)
    for at in range(0, len(text), _AT_ONCE):
        points = np.frombuffer(text[at : at + _AT_ONCE].encode("utf-32-le", "replace"), dtype="<u4")
        ascii_ = points[points < 128]
        upper, lower, digit = _UPPER[ascii_].sum(), _LOWER[ascii_].sum(), _DIGIT[ascii_].sum()
        totals += upper, lower, digit, len(ascii_) - upper - lower - digit - (_SPACE | _PLAIN)[ascii_].sum(), len(points)
    upper, lower, digit, symbol, size = totals
    # Long texts use fewer distinct words, so variety is the mean over stretches of 200 words.
    stretches = [words[i : i + 200] for i in range(0, len(words), 200)]
    variety = sum(len(set(s)) for s in stretches) / max(1, len(words))
    common = max(Counter(words).values(), default=0) / max(1, len(words))
    return TextFigures(
        len(words), symbol / max(1, size), upper / max(1, upper + lower), digit / max(1, size), variety, common,
        sum(map(len, words)) / max(1, len(words)), 1 - len(set(lines)) / max(1, len(lines)),
        sum(not w[-1].isalnum() and w[-1] not in _MARKS for w in words) / max(1, len(words)),
        sum(map(str.__eq__, words, words[1:])) / max(1, len(words)),
        sum(map(str.isupper, (w for w in words if len(w) > 1))) / max(1, len(words)),
    )


#: Each labeller votes GOOD or BAD, or abstains between its two bounds: (figure, good up to, bad from).
LABELLERS = (
    ("symbols", 0.01, 0.04),
    ("capitals", 0.10, 0.40),
    ("digits", 0.02, 0.20),
    ("common", 0.15, 0.30),
    ("repeated_lines", 0.05, 0.30),
    ("monotony", 0.35, 0.60),
    ("strange_words", 3.0, 7.0),
    ("noisy_words", 0.05, 0.20),
    ("echoes", 0.05, 0.20),
    ("shouting", 0.10, 0.40),
)


def votes(text: str) -> tuple[int, ...]:
    """The vote of every labeller on a text; all abstain on texts of fewer than 5 words."""
    figures = text_figures(text)
    if figures.words < 5:
        return (ABSTAIN,) * len(LABELLERS)
    seen = vars(figures) | {"monotony": 1 - figures.variety, "strange_words": abs(figures.mean_word - 6)}
    return tuple(GOOD if seen[name] <= good else BAD if seen[name] >= bad else ABSTAIN for name, good, bad in LABELLERS)


@dataclass
class LabelModel:
    """How often each labeller gives each vote on bad and on good documents."""

    prior: float
    rates: np.ndarray  # labeller, class, vote

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that documents with these votes are good."""
        scores = np.log([1 - self.prior, self.prior]) + sum(np.log(self.rates[j][:, votes[:, j]]).T for j in range(votes.shape[1]))
        return 1 / (1 + np.exp(np.clip(scores[:, 0] - scores[:, 1], -500, 500)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, false_alarms: float = 0.002, trust: float = 0.2) -> LabelModel:
    """Expectation-maximisation over the distinct vote patterns and how many documents have each.

    Labellers are taken to err independently within a class. Bad documents differ in kind and
    mostly fail one or two labellers, so the start is that any BAD vote is right, and a prior
    says that labellers accuse good documents rarely: a share of ``false_alarms``, with the
    weight of the share ``trust`` of all documents.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.05, 0.95)
    prior = np.array([[1, 1, 1], [false_alarms, (1 - false_alarms) / 2, (1 - false_alarms) / 2]]) * [[1], [trust * counts.sum()]]
    model = LabelModel(0.5, np.full((patterns.shape[1], 2, 3), 1 / 3))
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        total = weight.sum(axis=1)
        rates = np.stack([[[(w * (patterns[:, j] == v)).sum() for v in range(3)] for w in weight] for j in range(patterns.shape[1])]) + prior
        model = LabelModel(float((total[1] + 1) / (total.sum() + 2)), rates / rates.sum(axis=2, keepdims=True))
        after = model.posterior(patterns)
        if np.abs(after - good).max() < 1e-6:
            break
        good = after
    return model


def hashed_features(text: str) -> np.ndarray:
    """Shares of hashed character pairs, with letters reduced to capital or small: the text's texture.

    The first half of the bins holds pairs of character kinds at distances of one to eight, the
    second half the counts of words by their share in the text.
    """
    out = np.zeros(BINS)
    for at in range(0, len(text), _AT_ONCE):
        points = np.frombuffer(text[at : at + _AT_ONCE].encode("utf-32-le", "replace"), dtype="<u4")
        known = np.minimum(points, 127)
        kinds = np.where(points > 127, 97, np.where(_UPPER[known], 65, np.where(_LOWER[known], 97, np.where(_DIGIT[known], 48, known)))).astype(np.int64)
        out[: BINS // 2] += np.bincount((kinds[:-1] * 128 + kinds[1:]) * 40503 % (BINS // 2), minlength=BINS // 2)
    words = text.split()
    for count, n in Counter(Counter(words).values()).items():
        share = int(-np.log2(count / len(words)))
        out[BINS // 2 + (share * 64 + min(63, count.bit_length())) * 40503 % (BINS // 2)] += n * count
    for half in (out[: BINS // 2], out[BINS // 2 :]):
        half /= np.linalg.norm(half) or 1.0
    return out


@dataclass
class QualityModel:
    """The label model and the linear scorer that learned from its posterior labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(hashed_features(text) @ self.weights + self.bias, -500, 500))))


def _train_scorer(features: np.ndarray, target: np.ndarray, rounds: int = 300, rate: float = 1.0, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient steps with per-weight rates."""
    # Both classes weigh the same, however rare bad documents are.
    balance = target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)
    w, b, seen, seen_b = np.zeros(features.shape[1]), 0.0, np.full(features.shape[1], 1e-8), 1e-8
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-np.clip(features @ w + b, -500, 500))) - target) * balance
        slope, slope_b = features.T @ error + decay * w, error.sum()
        seen += slope**2
        seen_b += slope_b**2
        w -= rate * slope / np.sqrt(seen)
        b -= rate * slope_b / np.sqrt(seen_b)
    return w, float(b)


def train_quality_model(docs: DataFrame, sample: int = 3000) -> QualityModel:
    """Learn what makes a good document from the labellers' votes on all of ``docs``.

    The votes of all documents are counted by pattern, at most 3 to the number of labellers. The
    scorer learns from a random sample of about ``sample`` documents, half of them from those
    that the label model holds for bad, as far as there are enough. Null texts take no part.
    """
    texts = docs.where("text is not null").select("text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen.update(votes(t.as_py()) for t in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(list(map(bytes, seen)), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["votes", "n"])

    rows = texts.mapInArrow(vote, "votes binary, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").collect()
    if not rows:
        return QualityModel(LabelModel(0.5, np.full((len(LABELLERS), 2, 3), 1 / 3)), np.zeros(BINS), 0.0)
    patterns, counts = np.array([list(r["votes"]) for r in rows]), np.array([r["n"] for r in rows])
    labels = fit_label_model(patterns, counts)
    good = labels.posterior(patterns) >= 0.5
    rates = [min(1.0, sample / 2 / max(1, counts[good == side].sum())) for side in (False, True)]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, draw in zip(*batch.columns):
                if draw.as_py() >= max(rates):
                    continue
                chance = float(labels.posterior(np.array([votes(text.as_py())]))[0])
                if draw.as_py() < rates[chance >= 0.5]:
                    values = hashed_features(text.as_py())
                    at = np.flatnonzero(values)
                    found.append((chance, at.astype("<u2").tobytes(), values[at].astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.float64(), pa.binary(), pa.binary()))], names=["good", "at", "x"])

    drawn = texts.select("text", F.rand(5).alias("draw")).mapInArrow(features, "good double, at binary, x binary").collect()
    drawn.sort()
    used, matrix = np.zeros(BINS, dtype=bool), np.zeros((len(drawn), BINS), dtype=np.float32)
    for i, row in enumerate(drawn):
        at = np.frombuffer(row["at"], dtype="<u2")
        matrix[i, at] = np.frombuffer(row["x"], dtype="<f4")
        used[at] = True
    weights = np.zeros(BINS)
    weights[used], bias = _train_scorer(matrix[:, used].astype(float), np.array([r["good"] for r in drawn])) if drawn else (0.0, 0.0)
    return QualityModel(labels, weights, bias)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good).

    Returns one row per row of ``docs``: ``doc_id``, ``score`` and ``keep``, whether the score
    reaches ``threshold``. Null texts and texts without a word score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 8 << 20):
                texts = part.column(1).to_pylist()
                scores = [shared.value.score(t) if t and not t.isspace() else 0.0 for t in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").withColumn("keep", F.col("score") >= threshold)
