"""Queries over the call log and the run table, input checks, and model comparison.

Grouping queries pre-aggregate map-side before their shuffle, so a visit id holding a large
share of the rows costs one partial row per task, not one task holding the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.functions import jsonv
from laudex.operators.envelope import with_envelope
from laudex.operators.validate import has_errors
from laudex.plans.analytics import REVIEW_THRESHOLD, is_suspicious, ratio
from laudex.plans.structure import KEY_FIELDS, call_results
from laudex.sources.tables import ID_COL, ORDER_COL, TEXT_COL

PAIR = (ID_COL, ORDER_COL)

# Reference SQL (DuckDB dialect) over the call log, stating what call_log_duplicates returns.
DUPLICATE_CALLS_SQL = """
SELECT CD_ATENDIMENTO, CD_ORDEM, modelo, tentativa,
       count(*) AS chamadas,
       count(DISTINCT resposta) AS respostas_distintas,
       min(id_chamada) AS primeiro_id
FROM respostas
GROUP BY CD_ATENDIMENTO, CD_ORDEM, modelo, tentativa
HAVING count(*) > 1
"""

# Reference SQL (DuckDB dialect) over the report table, stating what input_contract returns.
REPEATED_IDS_SQL = """
SELECT CD_ATENDIMENTO,
       count(*) AS ocorrencias,
       CASE WHEN CD_ATENDIMENTO IS NULL THEN 'nulo' ELSE 'duplicado' END AS motivo
FROM laudos
GROUP BY CD_ATENDIMENTO
HAVING CD_ATENDIMENTO IS NULL OR count(*) > 1
"""


def call_log_duplicates(calls: DataFrame) -> DataFrame:
    """Calls logged more than once for the same report, model and attempt."""
    keys = [ID_COL, ORDER_COL, "modelo", "tentativa"]
    grouped = calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("chamadas"),
        # Digests stand for the replies, so the texts themselves are not shuffled.
        F.countDistinct(F.unhex(F.sha2("resposta", 256))).alias("respostas_distintas"),
        F.min("id_chamada").alias("primeiro_id"),
    )
    return grouped.filter(F.col("chamadas") > 1)


def run_report(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Per run: calls, call and parse failures, mean latency, late calls and early stop."""
    ends = runs.select(F.col("id_execucao").alias("_r_id"), F.col("finalizada_em").alias("_r_end"))
    env = with_envelope(calls.select("id_execucao", "chamado_em", "latencia_s", "resposta", "erro_chamada"))
    env = env.join(ends, env["id_execucao"] == ends["_r_id"], "left")
    kind = F.col("error_kind")
    per_run = env.groupBy("id_execucao").agg(
        F.count(F.lit(1)).alias("chamadas"),
        F.count_if(kind == "call").alias("falhas_chamada"),
        F.count_if(kind == "no_json").alias("sem_json"),
        F.count_if(kind == "bad_json").alias("json_invalido"),
        F.avg("latencia_s").alias("latencia_media_s"),
        F.count_if(F.coalesce(F.col("chamado_em") > F.col("_r_end"), F.lit(False))).alias("atrasadas"),
    )
    per_run = per_run.withColumnRenamed("id_execucao", "_a_id")
    out = runs.join(per_run, runs["id_execucao"] == per_run["_a_id"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "id_execucao",
        "modelo",
        "tipo",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in ("chamadas", "falhas_chamada", "sem_json", "json_invalido")],
        "latencia_media_s",
        F.coalesce(F.col("atrasadas").cast("long"), zero).alias("atrasadas"),
        F.col("finalizada_em").isNull().alias("incompleta"),
    )


def latency_percentiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per model: call count, exact mean and approximate median and 95th percentile latency.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not grow with the
    number of calls; its rank error is at most ``1 / accuracy`` of the count.
    """
    timed = calls.filter(F.col("latencia_s").isNotNull())
    return timed.groupBy("modelo").agg(
        F.count(F.lit(1)).alias("chamadas"),
        F.avg("latencia_s").alias("latencia_media_s"),
        F.percentile_approx("latencia_s", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("latencia_s", 0.95, accuracy).alias("p95_s"),
    )


def pending_reports(reports: DataFrame, calls: DataFrame, model: str) -> DataFrame:
    """Non-blank exams without any logged call of ``model``, with their number of rows.

    Rows are first counted per exam key (map-side partial counts), so the anti-join shuffles
    one row per exam; a null ``CD_ORDEM`` never matches a call.
    """
    exams = (
        reports.filter(~jsonv.is_blank(F.col(TEXT_COL)))
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    logged = calls.filter(F.col("modelo") == F.lit(model)).select(
        F.col(ID_COL).alias("_c_id"), F.col(ORDER_COL).alias("_c_ordem")
    )
    cond = (exams[ID_COL] == logged["_c_id"]) & (exams[ORDER_COL] == logged["_c_ordem"])
    return exams.join(logged, cond, "left_anti").select(*PAIR, "linhas")


def input_profile(reports: DataFrame) -> DataFrame:
    """One row per column in table order: name, position, Spark SQL type and row count."""
    cols = [
        F.struct(
            F.lit(f.name).alias("coluna"),
            F.lit(i + 1).alias("posicao"),
            F.lit(f.dataType.simpleString().lower()).alias("tipo"),
        )
        for i, f in enumerate(reports.schema.fields)
    ]
    counted = reports.agg(F.count(F.lit(1)).alias("total_linhas"))
    return counted.select(F.inline(F.array(*cols)), "total_linhas")


class InputContractError(ValueError):
    """A required column of the report table is missing."""


def input_contract(reports: DataFrame, id_col: str = ID_COL, text_col: str = TEXT_COL) -> DataFrame:
    """Visit ids that are null or occur in more than one row, with their row counts.

    Raises :class:`InputContractError` when the id or text column is missing; offending ids
    are returned as rows, so the load itself can go on.
    """
    missing = [c for c in (id_col, text_col) if c not in reports.columns]
    if missing:
        raise InputContractError(f"missing required columns: {', '.join(missing)}")
    counts = reports.groupBy(id_col).agg(F.count(F.lit(1)).alias("ocorrencias"))
    bad = counts.filter(F.col(id_col).isNull() | (F.col("ocorrencias") > 1))
    return bad.select(
        F.col(id_col).alias(ID_COL),
        "ocorrencias",
        F.when(F.col(id_col).isNull(), F.lit("nulo")).otherwise(F.lit("duplicado")).alias("motivo"),
    )


def compared_calls(
    reports: DataFrame,
    calls: DataFrame,
    runs: DataFrame,
    model_a: str,
    model_b: str,
    fields: tuple[str, ...] = KEY_FIELDS,
    validated: bool = False,
) -> DataFrame:
    """Exam keys of non-blank report rows with a chosen call under both models, side by side.

    Each side carries the chosen call's success, latency and ``fields``, prefixed ``a_`` and
    ``b_``, and with ``validated`` also whether its document breaks the template.
    """
    exams = (
        reports.filter(~jsonv.is_blank(F.col(TEXT_COL)) & F.col(ORDER_COL).isNotNull())
        .select(*PAIR)
        .distinct()
    )

    def side(model: str, prefix: str) -> DataFrame:
        flag = {"tem_erros_validacao": has_errors(F.col("laudo_estruturado"))} if validated else {}
        res = call_results(calls, runs, model, extra=flag, fields=fields)
        return res.select(
            F.col("_c_id").alias(f"{prefix}id"),
            F.col("_c_ordem").alias(f"{prefix}ordem"),
            F.col("_c_kind").isNull().alias(f"{prefix}sucesso"),
            *[F.col(c).alias(prefix + c) for c in ("tempo_processamento_s", *fields, *flag)],
        )

    a, b = side(model_a, "a_"), side(model_b, "b_")
    both = exams.join(a, (exams[ID_COL] == a["a_id"]) & (exams[ORDER_COL] == a["a_ordem"]))
    return both.join(b, (both[ID_COL] == b["b_id"]) & (both[ORDER_COL] == b["b_ordem"]))


def model_compare_summary(
    reports: DataFrame,
    calls: DataFrame,
    runs: DataFrame,
    model_a: str,
    model_b: str,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Per model, over the exams both structured: successes, failures, latency, confidence, review."""
    both = compared_calls(reports, calls, runs, model_a, model_b, ("birads", "confianca_media"), validated=True)
    sides = {"a_": model_a, "b_": model_b}

    def stats(p: str) -> Column:
        ok, confidence = F.col(f"{p}sucesso"), F.col(f"{p}confianca_media")
        review = is_suspicious(F.col(f"{p}birads")) | (confidence < F.lit(threshold)) | F.col(f"{p}tem_erros_validacao")
        return F.struct(
            F.count(F.lit(1)).alias("relatorios"),
            F.count_if(ok).alias("sucessos"),
            F.count_if(~ok).alias("falhas"),
            F.avg(f"{p}tempo_processamento_s").alias("latencia_media_s"),
            F.avg(F.when(ok, confidence)).alias("confianca_media"),
            F.count_if(ok & F.coalesce(review, F.lit(False))).alias("revisao"),
        )

    # One pass over the joined calls gives both models' figures.
    totals = both.agg(*[stats(p).alias(p) for p in sides])
    rows = [F.struct(F.lit(model).alias("modelo"), F.col(f"{p}.*")) for p, model in sides.items()]
    return totals.select(F.inline(F.array(*rows)))


def model_field_agreement(
    reports: DataFrame, calls: DataFrame, runs: DataFrame, model_a: str, model_b: str
) -> DataFrame:
    """Per key field: exams both models structured, exact agreements (nulls equal) and share."""
    both = compared_calls(reports, calls, runs, model_a, model_b)
    ok = both.filter(F.col("a_sucesso") & F.col("b_sucesso"))
    aggs = []
    for field in KEY_FIELDS:
        aggs.append(F.count_if(F.col(f"a_{field}").eqNullSafe(F.col(f"b_{field}"))).alias(f"iguais_{field}"))
    agg = ok.agg(F.count(F.lit(1)).alias("ambos"), *aggs)
    rows = F.array(
        *[F.struct(F.lit(f).alias("campo"), F.col(f"iguais_{f}").cast("long").alias("iguais")) for f in KEY_FIELDS]
    )
    long = agg.select("ambos", F.inline(rows))
    return long.select(
        "campo",
        F.col("ambos").cast("long").alias("ambos"),
        "iguais",
        ratio(F.col("iguais"), F.col("ambos"), 4).alias("concordancia"),
    )
