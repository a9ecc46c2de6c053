"""The production plan: every report row, its chosen model reply, the envelope and key fields.

Plan shape (two shuffles, both on the exam key ``(CD_ATENDIMENTO, CD_ORDEM)``):

1. The call log is filtered to one model, pruned to the columns it needs, dealt by exam key into parts
   of a few thousand calls and ranked there (greatest attempt, then call time, then call id). Replies
   shrink so much when compressed that parts sized by their shuffled bytes would hold gigabytes of text.
2. Only the chosen calls are parsed, right after that shuffle: the JSON span is cut, parsed once
   into a variant, and every derived field is read from it. The work spreads over the shuffle
   partitions instead of following the report files' splits.
3. Report rows are left-joined to the parsed calls on the exam key. Rows that must never look a
   reply up (blank text, null ``CD_ORDEM``) get a join key that cannot match and that spreads
   them over all partitions, so a visit id holding a large share of the rows, or the many null
   ``CD_ORDEM`` values, cannot pile up in one task.
4. The run table is joined to the chosen calls. It is tiny, so the optimizer broadcasts it
   while its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it
   otherwise; the same size rule decides whether the parsed calls are broadcast to the reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudex.functions import jsonv
from laudex.operators.envelope import BLANK_MESSAGE, NO_REPLY_MESSAGE, with_envelope
from laudex.operators.fields import confidence_columns, key_field_columns
from laudex.sources.tables import ID_COL, ORDER_COL, REPORT_COLUMNS, TEXT_COL

DEFAULT_MODEL = "llm-grande-70b"
DEFAULT_AT = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)

KEY_FIELDS = ("birads", "acr", "num_achados", "lateralidade", "comparacao_disponivel")
DERIVED_FIELDS = KEY_FIELDS + ("confianca_media", "confianca_minima")

RESULT_COLUMNS = REPORT_COLUMNS + (
    "dt_processamento",
    "processamento_sucesso",
    "laudo_estruturado",
    "modelo_llm",
    "erro_processamento",
    "error_kind",
    *DERIVED_FIELDS,
    "tempo_processamento_s",
)

_CALL_FIELDS = ("id_chamada", "id_execucao", "latencia_s", "resposta", "erro_chamada")

#: About so many calls are sorted, parsed and checked in one task; up to ten times as many of a very long log.
CALLS_PER_PART = 5000
#: Spark writes up to so many parts straight to disk. For more, each task first holds all the replies that it reads.
_DIRECT_PARTS = 200


def _dealt_by_exam(calls: DataFrame) -> DataFrame:
    """The calls in parts by exam key: as many as keep all cores busy, and more for a long log."""
    n, cores = calls.count(), calls.sparkSession.sparkContext.defaultParallelism
    busy, small = min(cores, n // 100), min(n // CALLS_PER_PART, _DIRECT_PARTS)
    return calls.repartition(max(1, busy, small, n // (10 * CALLS_PER_PART)), ID_COL, ORDER_COL)


def chosen_calls(
    calls: DataFrame,
    model: str,
    min_attempt: int | None = None,
    max_attempt: int | None = None,
) -> DataFrame:
    """The single call per exam key that a report row uses, among one model's calls.

    Ties on attempt are broken by the later call time, then the larger call id, so duplicate
    log rows left by task retries resolve the same way on every run.
    """
    c = calls.filter(
        (F.col("modelo") == F.lit(model)) & F.col(ID_COL).isNotNull() & F.col(ORDER_COL).isNotNull()
    )
    if min_attempt is not None:
        c = c.filter(F.col("tentativa") >= min_attempt)
    if max_attempt is not None:
        c = c.filter(F.col("tentativa") <= max_attempt)
    c = _dealt_by_exam(c.select(ID_COL, ORDER_COL, "tentativa", "chamado_em", *_CALL_FIELDS))
    w = Window.partitionBy(ID_COL, ORDER_COL).orderBy(
        F.col("tentativa").desc(), F.col("chamado_em").desc(), F.col("id_chamada").desc()
    )
    ranked = c.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return ranked.select(
        F.col(ID_COL).alias("_c_id"), F.col(ORDER_COL).alias("_c_ordem"), *_CALL_FIELDS
    )


def call_results(
    calls: DataFrame,
    runs: DataFrame,
    model: str,
    min_attempt: int | None = None,
    max_attempt: int | None = None,
    extra: dict[str, Column] | None = None,
    fields: tuple[str, ...] = DERIVED_FIELDS,
) -> DataFrame:
    """Chosen calls with their run start, envelope and the ``fields`` derived from the reply.

    ``extra`` maps output names to expressions over the envelope columns (``_doc``,
    ``sucesso``, ``resposta``, ``error_kind`` ...), evaluated here on the call side.
    """
    best = chosen_calls(calls, model, min_attempt, max_attempt)
    starts = runs.select(F.col("id_execucao").alias("_r_id"), F.col("iniciada_em").alias("_c_start"))
    best = best.join(starts, best["id_execucao"] == starts["_r_id"], "left").drop("_r_id")
    env = with_envelope(best)
    ok = F.col("sucesso")
    doc = F.col("_doc")
    values = key_field_columns(doc) | confidence_columns(doc)
    extra = extra or {}
    # Extra columns (possibly Python UDFs) are computed once in a projection, then passed
    # through the fence with the derived fields, so no filter can pull them apart again.
    staged = env.select("*", *[expr.alias(f"_x_{name}") for name, expr in extra.items()])
    derived = {c: F.when(ok, values[c]) for c in fields}
    derived.update({name: F.col(f"_x_{name}") for name in extra})
    fenced = jsonv.fenced(staged, derived) if derived else staged
    return fenced.select(
        "_c_id",
        "_c_ordem",
        "_c_start",
        "id_chamada",
        F.col("latencia_s").alias("tempo_processamento_s"),
        F.col("error_kind").alias("_c_kind"),
        F.col("erro").alias("_c_erro"),
        "laudo_estruturado",
        *derived,
    )


def _unmatchable_key(row_cols: list[str]) -> Column:
    # A control-character prefix never occurs in real order numbers; the hash spreads the rows.
    return F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in row_cols]).cast("string"))


def structure_reports(
    reports: DataFrame,
    calls: DataFrame,
    runs: DataFrame,
    model: str = DEFAULT_MODEL,
    at: dt.datetime = DEFAULT_AT,
    min_attempt: int | None = None,
    max_attempt: int | None = None,
    extra: dict[str, Column] | None = None,
    keep: tuple[str, ...] = REPORT_COLUMNS,
    fields: tuple[str, ...] = DERIVED_FIELDS,
) -> DataFrame:
    """The results table: one row per report row with envelope, key fields and confidence.

    Blank texts fail with ``Laudo vazio`` and never look a reply up; a row without a logged
    call fails with kind ``call`` and message ``sem resposta``. ``dt_processamento`` is the
    start of the chosen call's run, else ``at``. ``extra`` adds call-side columns (see
    :func:`call_results`), null where the row has no call; ``keep`` lists the input columns to
    carry, which must include the seven report columns. Output: the results columns, then the
    other ``keep`` columns, then the ``extra`` columns. A query that reads only some of the
    derived columns names them in ``fields``, and the others are neither computed nor returned.
    """
    results = call_results(calls, runs, model, min_attempt, max_attempt, extra, fields)
    return attach_results(reports, results, model, at, keep, (*fields, *(extra or {})))


def attach_results(
    reports: DataFrame,
    results: DataFrame,
    model: str = DEFAULT_MODEL,
    at: dt.datetime = DEFAULT_AT,
    keep: tuple[str, ...] = REPORT_COLUMNS,
    derived: tuple[str, ...] = DERIVED_FIELDS,
) -> DataFrame:
    """Give every report row the outcome of its call in ``results`` (see :func:`call_results`).

    ``results`` can be a stored table, so that several loads share one parse of the call log.
    """
    rows = reports.select(*keep).withColumn("_blank", jsonv.is_blank(F.col(TEXT_COL)))
    lookup = ~F.col("_blank") & F.col(ORDER_COL).isNotNull() & F.col(ID_COL).isNotNull()
    rows = rows.withColumn(
        "_k_ordem", F.when(lookup, F.col(ORDER_COL)).otherwise(_unmatchable_key(list(keep)))
    )
    joined = rows.join(
        results,
        (rows[ID_COL] == results["_c_id"]) & (rows["_k_ordem"] == results["_c_ordem"]),
        "left",
    )
    blank = F.col("_blank")
    no_call = F.col("id_chamada").isNull()
    kind = F.when(blank, F.lit("blank")).when(no_call, F.lit("call")).otherwise(F.col("_c_kind"))
    message = (
        F.when(blank, F.lit(BLANK_MESSAGE))
        .when(no_call, F.lit(NO_REPLY_MESSAGE))
        .otherwise(F.col("_c_erro"))
    )
    others = [c for c in keep if c not in REPORT_COLUMNS]
    return joined.select(
        *[F.col(c) for c in REPORT_COLUMNS],
        F.coalesce(F.col("_c_start"), F.lit(at)).alias("dt_processamento"),
        kind.isNull().alias("processamento_sucesso"),
        F.col("laudo_estruturado"),
        F.lit(model).alias("modelo_llm"),
        message.alias("erro_processamento"),
        kind.alias("error_kind"),
        *[F.col(c) for c in derived if c in DERIVED_FIELDS],
        F.col("tempo_processamento_s"),
        *[F.col(c) for c in others],
        *[F.col(c) for c in derived if c not in DERIVED_FIELDS],
    )
