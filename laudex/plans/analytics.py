"""Quality, distribution and triage queries over the results table.

All of them read a handful of saved columns, so the scan prunes the report text and the JSON
document away unless a query returns them. Aggregates run partial-then-final; the global
shares use a window over the already grouped rows, whose count is bounded by the number of
distinct values, not by the table size. Numbering of a whole ordered result (the review queue)
is distributed: see :func:`global_row_number`.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudex import session
from laudex.sources.sinks import materialize_once

SUSPICIOUS = ("4", "5")
REVIEW_THRESHOLD = 0.7
SUCCESS_TARGET = 0.95
CONFIDENCE_TARGET = 0.85

FINDING_BUCKETS = (
    (0, 0, "Sem achados"),
    (1, 1, "1 achado"),
    (2, 3, "2-3 achados"),
    (4, None, "4+ achados"),
)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up once, in whole numbers."""
    return _rounded(part, whole, 100, places)


def ratio(part: Column, whole: Column, places: int) -> Column:
    """``part / whole`` rounded half up once, in whole numbers."""
    return _rounded(part, whole, 1, places)


def _rounded(part: Column, whole: Column, factor: int, places: int) -> Column:
    """``factor * part / whole``: the whole number of last places, then one exact division."""
    top = 2 * factor * 10**places * part.cast("long") + whole.cast("long")
    bottom = F.nullif(2 * whole.cast("long"), F.lit(0))
    return F.when(whole > 0, (top - top % bottom) / bottom / F.lit(float(10**places)))


def is_suspicious(birads: Column | None = None) -> Column:
    """BI-RADS exactly 4 or 5 (``4A`` or `` 4`` are not)."""
    return (F.col("birads") if birads is None else birads).isin(*SUSPICIOUS)


def in_review(threshold: float = REVIEW_THRESHOLD) -> Column:
    """Review condition of a results row: suspicious, low confidence or template errors."""
    return F.coalesce(
        is_suspicious()
        | (F.col("confianca_media") < F.lit(threshold))
        | F.col("tem_erros_validacao"),
        F.lit(False),
    )


def _days(day: dt.date | None, runs: DataFrame | None) -> DataFrame | None:
    if day is not None or runs is None:
        return None
    return runs.agg(utc_date(F.min("iniciada_em")).alias("_day"))


def _on_day(results: DataFrame, day: dt.date | None, runs: DataFrame | None) -> DataFrame:
    """Rows whose UTC processing date is ``day``; by default the first run's UTC start date.

    The default day is a one-row aggregate joined by equality, so the day is never pulled to
    the driver and the join's small side has a fixed size of one row.
    """
    d = utc_date(F.col("dt_processamento"))
    if day is not None:
        return results.filter(d == F.lit(day))
    days = _days(day, runs)
    return results.join(F.broadcast(days), d == F.col("_day"), "left_semi")


def suspicious_all(results: DataFrame) -> DataFrame:
    """Every row whose BI-RADS is exactly 4 or 5, with all columns."""
    return results.filter(is_suspicious())


def text_search(results: DataFrame, term: str) -> DataFrame:
    """Rows whose report text contains ``term``, compared code point by code point."""
    return results.filter(F.col("DS_LAUDO_MEDICO").contains(F.lit(term))).select(
        "CD_ATENDIMENTO", "CD_ORDEM", "DS_LAUDO_MEDICO", "birads"
    )


def lookup_by_id(results: DataFrame, visit_id: str) -> DataFrame:
    """The structured documents of one visit (a visit may hold several exams)."""
    return results.filter(F.col("CD_ATENDIMENTO") == F.lit(visit_id)).select(
        "CD_ATENDIMENTO", "CD_ORDEM", "processamento_sucesso", "laudo_estruturado"
    )


def suspicious_on_day(results: DataFrame, day: dt.date | None = None, runs: DataFrame | None = None) -> DataFrame:
    """The day's successful BI-RADS 4 and 5 rows with finding count, confidence and document."""
    rows = results.filter(F.col("processamento_sucesso") & is_suspicious())
    return _on_day(rows, day, runs).select(
        "CD_ATENDIMENTO", "CD_ORDEM", "birads", "acr", "num_achados", "confianca_media",
        "laudo_estruturado", "dt_processamento",
    )


def low_confidence(results: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Rows whose mean section confidence is strictly below ``threshold``."""
    return results.filter(F.col("confianca_media") < F.lit(threshold)).select(
        "CD_ATENDIMENTO", "CD_ORDEM", "birads", "confianca_media"
    )


def failed_on_day(results: DataFrame, day: dt.date | None = None, runs: DataFrame | None = None) -> DataFrame:
    """The day's failed rows with their text, ready to be sent again."""
    rows = results.filter(~F.col("processamento_sucesso"))
    return _on_day(rows, day, runs).select(
        "CD_ATENDIMENTO", "CD_ORDEM", "DS_LAUDO_MEDICO", "error_kind", "erro_processamento"
    )


#: In a summary, how many results rows each of its rows stands for.
ROWS = "_linhas"
_VALUES = ("processamento_sucesso", "error_kind", "birads", "acr", "num_achados")
_MEASURES = ("confianca_media", "tempo_processamento_s")


def summarise(results: DataFrame) -> DataFrame:
    """The results by combination of their values, which are few, with counts and sums.

    :func:`run_stats`, :func:`birads_counts`, :func:`error_counts`, :func:`quality_gate`, :func:`batch_summary` and the
    three distributions take a summary in place of the results. Summaries of several loads add up by ``unionByName``.
    """
    sums = [expr for m in _MEASURES for expr in (F.sum(m).alias(f"{m}_soma"), F.count(m).alias(f"{m}_n"))]
    return results.groupBy(*_VALUES).agg(F.count("*").alias(ROWS), *sums)


def _row_count(results: DataFrame, which: Column | None = None) -> Column:
    """The number of results rows (for which ``which`` holds), also out of a summary."""
    if ROWS not in results.columns:
        return F.count(F.lit(1)) if which is None else F.count_if(which).cast("long")
    return F.coalesce(F.sum(ROWS if which is None else F.when(which, F.col(ROWS))), F.lit(0).cast("long"))


def _success_mean(results: DataFrame, measure: str) -> Column:
    """The mean of a measure over the successful rows, also out of a summary."""
    ok = F.col("processamento_sucesso")
    if ROWS not in results.columns:
        return F.avg(F.when(ok, F.col(measure)))
    return F.sum(F.when(ok, F.col(f"{measure}_soma"))) / F.nullif(F.sum(F.when(ok, F.col(f"{measure}_n"))), F.lit(0))


def run_stats(results: DataFrame) -> DataFrame:
    """Rows, successes, success rate and distinct BI-RADS and density values."""
    agg = results.agg(
        _row_count(results).alias("total_laudos"),
        _row_count(results, F.col("processamento_sucesso")).alias("sucessos"),
        F.countDistinct("birads").alias("birads_distintos"),
        F.countDistinct("acr").alias("acr_distintos"),
    )
    return agg.select(
        "total_laudos",
        "sucessos",
        percent(F.col("sucessos"), F.col("total_laudos")).alias("taxa_sucesso_pct"),
        "birads_distintos",
        "acr_distintos",
    )


def _counts(results: DataFrame, key: str) -> DataFrame:
    ok = results.filter(F.col("processamento_sucesso"))
    return ok.groupBy(key).agg(_row_count(results).alias("quantidade"))


def birads_counts(results: DataFrame) -> DataFrame:
    """Successful rows per exact BI-RADS value, null included, by BI-RADS."""
    return _counts(results, "birads").orderBy(F.col("birads").asc_nulls_first())


def error_counts(results: DataFrame) -> DataFrame:
    """Failed rows per error kind, largest first."""
    failed = results.filter(~F.col("processamento_sucesso"))
    return (
        failed.groupBy("error_kind")
        .agg(_row_count(results).alias("quantidade"))
        .orderBy(F.col("quantidade").desc(), F.col("error_kind").asc())
    )


def _share(grouped: DataFrame) -> DataFrame:
    # The window runs over the grouped rows only; their number is the number of distinct keys.
    total = F.sum("quantidade").over(Window.partitionBy())
    return grouped.withColumn("percentual", percent(F.col("quantidade"), total))


def birads_distribution(results: DataFrame) -> DataFrame:
    """Share of successful rows per BI-RADS value."""
    return _share(_counts(results, "birads")).orderBy(F.col("birads").asc_nulls_first())


def acr_distribution(results: DataFrame) -> DataFrame:
    """Share of successful rows per density class."""
    return _share(_counts(results, "acr")).orderBy(F.col("acr").asc_nulls_first())


def finding_bucket(n: Column) -> Column:
    expr = None
    for low, high, label in FINDING_BUCKETS:
        cond = (n >= low) if high is None else n.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def findings_distribution(results: DataFrame) -> DataFrame:
    """Share of successful rows per finding-count bucket, largest first."""
    ok = results.filter(F.col("processamento_sucesso"))
    bucket = finding_bucket(F.col("num_achados")).alias("categoria_achados")
    grouped = ok.groupBy(bucket).agg(_row_count(results).alias("quantidade"))
    return _share(grouped).orderBy(F.col("quantidade").desc(), F.col("categoria_achados").asc())


def _gate_columns(rate: Column, confidence: Column) -> list[Column]:
    return [
        (rate > F.lit(SUCCESS_TARGET)).alias("passa_sucesso"),
        (confidence > F.lit(CONFIDENCE_TARGET)).alias("passa_confianca"),
    ]


def quality_gate(results: DataFrame) -> DataFrame:
    """Success rate and mean confidence of a load against the acceptance targets."""
    agg = results.agg(
        _row_count(results).alias("_n"),
        _row_count(results, F.col("processamento_sucesso")).alias("_ok"),
        _success_mean(results, "confianca_media").alias("confianca_media"),
    )
    rate = F.when(F.col("_n") > 0, F.col("_ok") / F.col("_n"))
    return agg.select(
        rate.alias("taxa_sucesso"),
        "confianca_media",
        *_gate_columns(rate, F.col("confianca_media")),
    )


def _top(df: DataFrame, order: list[Column], k: int, name: str = "posicao") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 (a distributed top-k, then k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def suspicious_top(results: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most urgent suspicious rows: BI-RADS 5 first, newest first, then by id."""
    rows = results.filter(F.col("processamento_sucesso") & is_suspicious())
    order = [
        F.col("birads").desc(),
        F.col("dt_processamento").desc(),
        F.col("CD_ATENDIMENTO").asc(),
        F.col("CD_ORDEM").asc(),
    ]
    top = _top(rows, order, k)
    return top.select(
        "posicao", "CD_ATENDIMENTO", "CD_ORDEM", "birads", "acr", "num_achados", "dt_processamento"
    )


def failed_sample(results: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` failed rows by visit id and order number, nulls first."""
    rows = results.filter(~F.col("processamento_sucesso"))
    order = [F.col("CD_ATENDIMENTO").asc_nulls_first(), F.col("CD_ORDEM").asc_nulls_first()]
    top = _top(rows, order, k)
    return top.select("posicao", "CD_ATENDIMENTO", "CD_ORDEM", "erro_processamento", "DS_LAUDO_MEDICO")


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number every row of ``df`` from 1 in ``order`` without moving all rows into one task.

    The rows are range-partitioned and sorted; each row takes its position inside its
    partition from ``monotonically_increasing_id`` and adds the number of rows in all earlier
    partitions. Only one row per partition (its count) is gathered into a single task. The
    sorted rows are written once to the shared folder with their partition numbers, so the
    counts and the rows cannot come from two different ways of cutting the ranges. ``df`` itself is
    written before that, since Spark reads it twice: to find the ranges, and to sort.
    """
    spark = df.sparkSession
    folder = f"{session.work_path(spark, 'row_number')}/{uuid.uuid4().hex}"
    ordered = materialize_once(df, f"{folder}-rows").orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = materialize_once(ordered, folder)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_pid").alias("_opid"),
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    numbered = ordered.join(F.broadcast(offsets), F.col("_pid") == F.col("_opid"), "left")
    out = numbered.withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
    return out.drop("_pid", "_mid", "_opid", "_off")


def review_queue(flagged: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """The physicians' queue, numbered: most severe BI-RADS first, then least confident.

    ``flagged`` is the results table with ``tem_erros_validacao``.
    """
    rows = flagged.filter(F.col("processamento_sucesso") & in_review(threshold)).select(
        "CD_ATENDIMENTO", "CD_ORDEM", "birads", "confianca_media", "tem_erros_validacao"
    )
    order = [
        F.col("birads").desc_nulls_last(),
        F.col("confianca_media").asc(),
        F.col("CD_ATENDIMENTO").asc(),
        F.col("CD_ORDEM").asc(),
    ]
    numbered = global_row_number(rows, order, "posicao")
    return numbered.select(
        "posicao", "CD_ATENDIMENTO", "CD_ORDEM", "birads", "confianca_media", "tem_erros_validacao"
    )


def review_sample(results: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """A repeatable sample of ``n`` structured exams: the smallest MD5 of id, order and seed."""
    ok = results.filter(F.col("processamento_sucesso"))
    pairs = ok.groupBy("CD_ATENDIMENTO", "CD_ORDEM").agg(
        F.first("birads").alias("birads"),
        F.first("acr").alias("acr"),
        F.first("num_achados").alias("num_achados"),
    )
    key = F.md5(
        F.concat_ws(
            "|", F.col("CD_ATENDIMENTO"), F.coalesce(F.col("CD_ORDEM"), F.lit("")), F.lit(str(seed))
        )
    )
    return pairs.orderBy(key).limit(n).select("CD_ATENDIMENTO", "CD_ORDEM", "birads", "acr", "num_achados")


def quality_summary(flagged: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """One-row quality report: volume, success, confidence, suspicious and review counts."""
    ok = F.col("processamento_sucesso")
    agg = flagged.agg(
        F.count(F.lit(1)).alias("total_laudos"),
        F.count_if(F.col("processamento_sucesso")).cast("long").alias("sucessos"),
        F.avg(F.when(ok, F.col("confianca_media"))).alias("confianca_media"),
        F.count_if(ok & is_suspicious()).cast("long").alias("suspeitos"),
        F.count_if(F.col("confianca_media") < F.lit(threshold)).cast("long").alias("baixa_confianca"),
        F.count_if(F.col("tem_erros_validacao")).cast("long").alias("com_erros_validacao"),
        F.count_if(ok & in_review(threshold)).cast("long").alias("fila_revisao"),
        F.sum(F.when(ok, F.col("num_achados"))).cast("long").alias("total_achados"),
    )
    rate = F.when(F.col("total_laudos") > 0, F.col("sucessos") / F.col("total_laudos"))
    return agg.select(
        "total_laudos",
        "sucessos",
        percent(F.col("sucessos"), F.col("total_laudos")).alias("taxa_sucesso_pct"),
        "confianca_media",
        "suspeitos",
        "baixa_confianca",
        "com_erros_validacao",
        "fila_revisao",
        "total_achados",
        *_gate_columns(rate, F.col("confianca_media")),
    )


def daily_triage(flagged: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Per UTC processing day: volume, failures, suspicious rows and review load."""
    ok = F.col("processamento_sucesso")
    return (
        flagged.groupBy(utc_date(F.col("dt_processamento")).alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(ok).cast("long").alias("sucessos"),
            F.count_if(~ok).cast("long").alias("falhas"),
            F.count_if(ok & is_suspicious()).cast("long").alias("suspeitos"),
            F.count_if(F.col("confianca_media") < F.lit(threshold)).cast("long").alias("baixa_confianca"),
            F.count_if(ok & in_review(threshold)).cast("long").alias("fila_revisao"),
        )
        .orderBy("dia")
    )


def batch_summary(results: DataFrame) -> DataFrame:
    """Successes, all rows and the mean latency of the successful rows."""
    return results.agg(
        _row_count(results, F.col("processamento_sucesso")).alias("sucessos"),
        _row_count(results).alias("total"),
        _success_mean(results, "tempo_processamento_s").alias("latencia_media_s"),
    )


def result_summary(results: DataFrame) -> DataFrame:
    """Short per-row summary; the extracted values are null where extraction failed."""
    ok = F.col("processamento_sucesso")
    return results.select(
        "CD_ATENDIMENTO",
        "CD_ORDEM",
        "processamento_sucesso",
        *[F.when(ok, F.col(c)).alias(c) for c in ("birads", "acr", "num_achados", "tempo_processamento_s")],
    )


def load_summary(results: DataFrame) -> DataFrame:
    """One small table about a load, one row per ``analise`` and ``categoria`` with count and share.

    ``geral`` holds all, successful and failed rows; ``birads``, ``acr`` and ``achados`` (finding
    counts) divide the successful rows, and ``erro`` the failed ones. The table is read once for
    its totals and once for the combinations of values, which are few.
    """
    ok = F.col("processamento_sucesso")
    totals = results.agg(F.count("*").alias("total"), F.count_if(ok).alias("sucesso")).withColumn("falha", F.col("total") - F.col("sucesso"))
    overall = totals.select(
        F.lit("geral").alias("analise"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("categoria"), F.col(c).alias("quantidade")) for c in ("total", "sucesso", "falha")])),
        F.col("total").alias("_base"),
    )
    kinds = {"birads": "birads", "acr": "acr", "achados": finding_bucket(F.col("num_achados")), "erro": "error_kind"}
    cells = results.groupBy(ok.alias("_ok"), *[(F.col(c) if isinstance(c, str) else c).alias(k) for k, c in kinds.items()]).agg(F.count("*").alias("_n"))
    pairs = {k: F.struct(F.lit(k).alias("analise"), F.col(k).alias("categoria")) for k in kinds}
    parts = F.when(F.col("_ok"), F.array(*[p for k, p in pairs.items() if k != "erro"])).otherwise(F.array(pairs["erro"]))
    divided = cells.select("_n", F.inline(parts)).groupBy("analise", "categoria").agg(F.sum("_n").alias("quantidade"))
    divided = divided.withColumn("_base", F.sum("quantidade").over(Window.partitionBy("analise")))
    return overall.unionByName(divided).select("analise", "categoria", "quantidade", percent(F.col("quantidade"), F.col("_base")).alias("percentual"))


def preview(results: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` result rows by visit id and order number, for a look at a table."""
    return results.orderBy(*[F.col(c).asc_nulls_last() for c in ("CD_ATENDIMENTO", "CD_ORDEM", "dt_processamento")]).limit(k)


def preview_input(reports: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` report rows by visit id, for a look at a table before it is sent to a model."""
    order = [F.col(c).asc_nulls_last() for c in reports.columns if c in ("CD_ATENDIMENTO", "CD_ORDEM", "DS_LAUDO_MEDICO")]
    return reports.orderBy(*order).limit(k)
