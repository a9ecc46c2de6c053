"""A second reader: learns how suspicious findings are worded, and doubts categories that don't fit the findings.

The model weighs words and word pairs by how much more often they stand in suspicious reports (naive Bayes). Its whole
training is counting, so a second run gives the same probabilities however Spark cuts the rows, and the only
things that reach the driver are counts by word bucket, of a fixed size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudex.functions.wording import composed
from laudex.plans.analytics import is_suspicious
from laudex.sources.tables import ID_COL, ORDER_COL, TEXT_COL

FOLDS = 5
BUCKETS = 2**14
#: Weights and scores are whole numbers of thousandths, so that sums don't depend on their order.
UNIT = 1000
_PASSAGE = r"(?s)(?:\A|\n)ANÁLISE:(.*?)\nIMPRESSÃO:"
_CATEGORY = r"(?iu)(?:\bcategoria\s*)?\bBI-?RADS®?[\s:\-]*(?:categoria\s*)?[0-6]?[a-c]?\b"


def findings_passage(text: Column) -> Column:
    """The findings between the lines "ANÁLISE:" and "IMPRESSÃO:", without any category; null if a line is missing."""
    text = composed(text)
    return F.when(text.rlike(_PASSAGE), F.regexp_replace(F.regexp_extract(text, _PASSAGE, 1), _CATEGORY, " "))


def _features(passage: Column, buckets: int) -> Column:
    """The distinct buckets of a passage's words and neighbouring pairs; numbers count by their digits."""
    plain = F.regexp_replace(F.lower(passage), r"\d", "0")
    words = F.regexp_extract_all(plain, F.lit(r"([\p{L}]+|0+|[.;])"), 1)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.transform(F.concat(words, pairs), lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int")))


def exams_to_judge(results: DataFrame, folds: int = FOLDS, buckets: int = BUCKETS) -> DataFrame:
    """The successful results with a category of 0 to 6, and the features of their findings.

    All rows of one exam share a fold (``_parte``). Store this table before :func:`category_outliers` reads it.
    """
    rows = results.filter(F.col("processamento_sucesso") & F.col("birads").isin(*"0123456"))
    return rows.select(
        ID_COL, ORDER_COL, "birads",
        F.pmod(F.xxhash64(ID_COL, ORDER_COL), F.lit(folds)).cast("int").alias("_parte"),
        _features(findings_passage(F.col(TEXT_COL)), buckets).alias("_palavras"),
    )


def _learn(exams: DataFrame, folds: int, buckets: int) -> list[tuple[int, list[int]]]:
    """For each fold, the weights of all buckets, learned from the other folds."""
    counts = np.zeros((folds, 2, buckets + 1))
    seen = exams.filter(F.col("_palavras").isNotNull()).select("_parte", is_suspicious().cast("int").alias("s"), "_palavras")
    # The last bucket counts the reports themselves.
    words = seen.select("_parte", "s", F.explode(F.concat("_palavras", F.array(F.lit(buckets)))).alias("w"))
    for part, suspicious, word, n in words.groupBy("_parte", "s", "w").count().toLocalIterator():
        counts[part, suspicious, word] = n
    others = counts.sum(axis=0) - counts
    share = (others[:, :, :buckets] + 0.5) / (others[:, :, buckets:] + 1)
    weights = np.rint(UNIT * np.log(share[:, 1] / share[:, 0])).astype("int64")
    return [(part, w.tolist()) for part, w in enumerate(weights)]


def _fit_line(score: np.ndarray, yes: np.ndarray, no: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities by logistic regression over counted scores.

    The targets stay off 0 and 1, so the fit is finite even where a score parts the classes.
    """
    high, low = (yes.sum() + 1) / (yes.sum() + 2), 1 / (no.sum() + 2)
    n, hits = yes + no, yes * high + no * low
    x = np.stack([score, np.ones_like(score)])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        slope = (x * (n * p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(slope, x @ (hits - n * p))
        line = line + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-9:
            break
    return float(line[0]), float(line[1])


def category_outliers(exams: DataFrame, folds: int = FOLDS, buckets: int = BUCKETS) -> DataFrame:
    """How likely each exam's findings are suspicious (``prob_suspeito``), and how far its category is from that.

    ``exams`` is a stored table of :func:`exams_to_judge`. No exam is judged by a model that has seen it. Both values
    are null where the report has no findings passage. A high ``divergencia`` asks for a second look.
    """
    spark = exams.sparkSession
    # One row for each fold, of a fixed size, so it can go to every task.
    models = spark.createDataFrame(_learn(exams, folds, buckets), "_modelo int, _pesos array<long>")
    total = F.aggregate("_palavras", F.lit(0).cast("long"), lambda sum_, w: sum_ + F.get("_pesos", w))
    # Words of a sentence depend on each other; the mean weight keeps long passages from seeming surer than they are.
    score = F.floor(total * 10 / F.greatest(F.size("_palavras"), F.lit(1))).cast("long")

    learned = exams.filter(F.col("_palavras").isNotNull()).join(F.broadcast(models), F.col("_parte") != F.col("_modelo"))
    seen = learned.groupBy("_modelo", score.alias("score")).agg(F.count_if(is_suspicious()).alias("yes"), F.count("*").alias("n"))
    parts: dict[int, list] = {part: [] for part in range(folds)}
    for part, value, yes, n in seen.orderBy("_modelo", "score").toLocalIterator():
        parts[part].append((value / (10 * UNIT), yes, n - yes))
    lines = [(part, *(_fit_line(*np.array(rows, dtype=float).T) if rows else (0.0, 0.0))) for part, rows in parts.items()]
    models = models.join(spark.createDataFrame(lines, "_modelo int, _a double, _b double"), "_modelo")

    judged = exams.join(F.broadcast(models), F.col("_parte") == F.col("_modelo"), "left")
    chance = 1 / (1 + F.exp(-(F.col("_a") * score / (10 * UNIT) + F.col("_b"))))
    judged = judged.withColumn("prob_suspeito", F.when(F.col("_palavras").isNotNull(), chance))
    return judged.select(
        ID_COL, ORDER_COL, "birads", "prob_suspeito",
        F.when(is_suspicious(), 1 - F.col("prob_suspeito")).otherwise(F.col("prob_suspeito")).alias("divergencia"),
    )


def reader_quality(judged: DataFrame) -> DataFrame:
    """How well the reader ranks exams it had not seen: one row with the judged exams and ``acerto_pares``.

    That is the share of pairs of a suspicious and another exam in which the suspicious one has the higher
    probability. Probabilities that agree to four places count as ties, and ties count half.
    """
    level = F.round("prob_suspeito", 4).alias("p")
    counts = judged.filter(F.col("prob_suspeito").isNotNull()).groupBy(level).agg(
        F.count_if(is_suspicious()).alias("yes"), F.count_if(~is_suspicious()).alias("no")
    )
    below = F.coalesce(F.sum("no").over(Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # at most 10,001 rows
    won = counts.select("yes", "no", (F.col("yes") * (below + F.col("no") / 2)).alias("won"))
    pairs = F.nullif(F.sum("yes").cast("double") * F.sum("no"), F.lit(0.0))
    return won.agg(F.sum("yes").alias("suspeitos"), F.sum("no").alias("outros"), (F.sum("won") / pairs).alias("acerto_pares"))
