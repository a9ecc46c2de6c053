"""Report-level jobs built on the results plan: exports, reprocessing, resumable lots, CSV loads.

Every job reads its inputs as DataFrames and writes through Spark's writers. Jobs that must
survive a stop write each unit of work (a lot, a stream batch) to its own fresh folder and
record finished units in a small manifest table, so a restart neither repeats nor loses a unit
and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laudex.functions import jsonv
from laudex.functions.jsonv import at
from laudex.operators.fields import SETTING_PATH, stamped_json
from laudex.operators.validate import has_errors
from laudex.plans.structure import (
    DEFAULT_AT, DEFAULT_MODEL, DERIVED_FIELDS, RESULT_COLUMNS, attach_results, call_results, structure_reports,
)
from laudex.sources import sinks
from laudex.sources.csv_text import csv_scan
from laudex.sources.tables import REPORT_COLUMNS, ID_COL, ORDER_COL

EXPORT_COLUMNS = (
    "CD_ATENDIMENTO",
    "processamento_sucesso",
    "laudo_estruturado",
    "tempo_processamento_s",
    "erro_processamento",
)


def flagged_results(
    reports: DataFrame,
    calls: DataFrame,
    runs: DataFrame,
    model: str = DEFAULT_MODEL,
    fields: tuple[str, ...] = DERIVED_FIELDS,
) -> DataFrame:
    """The results table plus ``tem_erros_validacao`` of each row's chosen call."""
    return structure_reports(
        reports, calls, runs, model, extra={"tem_erros_validacao": has_errors(F.col("laudo_estruturado"))}, fields=fields
    )


def findings_json(reports: DataFrame, calls: DataFrame, runs: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Id, BI-RADS and the findings array (JSON) of every successful row with findings."""
    r = structure_reports(
        reports, calls, runs, model, extra={"achados": F.to_json(at(F.col("_doc"), "descricao_achados"))}
    )
    return r.filter(F.col("processamento_sucesso") & (F.col("num_achados") > 0)).select(
        ID_COL, ORDER_COL, "birads", "achados"
    )


def id_stamp(reports: DataFrame, calls: DataFrame, runs: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """The document's own visit id and the document with the row's visit id stamped in."""
    extra = {
        "cd_documento": jsonv.as_string(at(F.col("_doc"), "cd_atendimento")),
        "laudo_carimbado": stamped_json(F.col("_doc"), F.col("_c_id")),
    }
    r = structure_reports(reports, calls, runs, model, extra=extra)
    return r.filter(F.col("processamento_sucesso")).select(ID_COL, ORDER_COL, "cd_documento", "laudo_carimbado")


def structure_batch_dev(
    reports: DataFrame, calls: DataFrame, runs: DataFrame, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Development batch: stamped document, latency, reply size, raw reply and key fields."""
    doc = F.col("_doc")
    ok = F.col("sucesso")
    extra = {
        "_carimbado": F.when(ok, stamped_json(doc, F.col("_c_id"))),
        "tamanho_resposta": F.length("resposta").cast("int"),
        "resposta_bruta": F.when(F.col("error_kind").isin("no_json", "bad_json"), F.col("resposta")),
        "setting": F.when(ok, jsonv.as_scalar_text(at(doc, *SETTING_PATH))),
    }
    r = structure_reports(reports, calls, runs, model, extra=extra)
    ok_r = F.col("processamento_sucesso")
    return r.select(
        ID_COL,
        ORDER_COL,
        ok_r.alias("sucesso"),
        F.when(ok_r, F.col("_carimbado")).alias("laudo_estruturado"),
        F.col("erro_processamento").alias("erro"),
        "tempo_processamento_s",
        "tamanho_resposta",
        "resposta_bruta",
        F.when(ok_r, F.col("setting")).alias("setting"),
        "birads",
        "acr",
        "num_achados",
        "confianca_media",
    )


def export_results_json(results: DataFrame, path: str) -> DataFrame:
    """Write id, success, nested document, time and error as UTF-8 JSON Lines; read them back.

    The document is written as a nested JSON value (parsed to a variant first), not as an
    escaped string. The returned rows come from the written files.
    """
    rows = results.select(*EXPORT_COLUMNS)
    sinks.write_json_lines(
        rows, path, nested={"laudo_estruturado": F.try_parse_json(F.col("laudo_estruturado"))}
    )
    return read_results_json(results.sparkSession, path)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("CD_ATENDIMENTO", T.StringType()),
        T.StructField("processamento_sucesso", T.BooleanType()),
        T.StructField("laudo_estruturado", T.StringType()),
        T.StructField("tempo_processamento_s", T.DoubleType()),
        T.StructField("erro_processamento", T.StringType()),
    ]
)


def read_results_json(spark: SparkSession, path: str) -> DataFrame:
    """Read exported JSON Lines; the nested document comes back as its JSON text."""
    return spark.read.schema(EXPORT_SCHEMA).option("encoding", "UTF-8").json(path)


def reprocess_failed(
    first: DataFrame,
    calls: DataFrame,
    runs: DataFrame,
    model: str = DEFAULT_MODEL,
    day: dt.date | None = None,
    min_attempt: int = 2,
    at: dt.datetime = DEFAULT_AT,
) -> DataFrame:
    """Re-extract only the failed, non-blank rows of ``first`` with their later attempts.

    ``first`` is a stored results table, as it is read more than once. A retried row takes every derived column from its chosen
    call among attempts ``min_attempt`` and later; without such a call it stays as it was.
    Rows not retried pass through unchanged, so no row is lost or doubled.
    """
    from laudex.plans.analytics import utc_date

    retry = ~F.col("processamento_sucesso") & (F.col("error_kind") != F.lit("blank"))
    if day is not None:
        retry = retry & (utc_date(F.col("dt_processamento")) == F.lit(day))
    marked = first.withColumn("_retry", F.coalesce(retry, F.lit(False)))
    kept = marked.filter(~F.col("_retry")).drop("_retry")
    again = marked.filter(F.col("_retry")).drop("_retry")
    derived = [c for c in RESULT_COLUMNS if c not in REPORT_COLUMNS]
    prior = again.select(*REPORT_COLUMNS, *[F.col(c).alias(f"_prev_{c}") for c in derived])
    redone = structure_reports(
        prior,
        calls_of(again, calls),
        runs,
        model,
        at,
        min_attempt=min_attempt,
        extra={"_found": F.lit(True)},
        keep=tuple(prior.columns),
    )
    found = F.coalesce(F.col("_found"), F.lit(False))
    merged = redone.select(
        *REPORT_COLUMNS,
        *[F.when(found, F.col(c)).otherwise(F.col(f"_prev_{c}")).alias(c) for c in derived],
    )
    return kept.select(*RESULT_COLUMNS).unionByName(merged.select(*RESULT_COLUMNS))


def calls_of(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """The logged calls of the exams in ``rows``, so that no other reply is ranked or parsed."""
    return calls.join(rows.select(ID_COL, ORDER_COL).distinct(), [ID_COL, ORDER_COL], "left_semi")


def lot_of(n: int):
    """Lot number 0..n-1 from a hash of the exam key: stable across runs and restarts.

    Rows of one exam share a lot, and so do the exam's logged calls. A visit with many exams
    spreads over the lots.
    """
    key = F.xxhash64(F.col(ID_COL), F.coalesce(F.col(ORDER_COL), F.lit("")))
    return F.pmod(key, F.lit(n)).cast("int")


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("lote", T.IntegerType()),
        T.StructField("caminho", T.StringType()),
        T.StructField("concluido_em", T.TimestampType()),
    ]
)


#: The manifest's number for the inputs, which are written by lot before the first lot runs.
INPUTS = -1


def completed_units(spark: SparkSession, manifest: str) -> dict[int, str]:
    """Finished units recorded in a manifest: unit number -> folder of its one kept write.

    The manifest holds one short row per finished unit, so it is small by construction.
    """
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).collect()
    except Exception as exc:  # no manifest yet: nothing finished
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    done: dict[int, str] = {}
    for row in sorted(rows, key=lambda r: (r["concluido_em"], r["caminho"])):
        done.setdefault(row["lote"], row["caminho"])
    return done


def resume_batched_run(
    spark: SparkSession,
    reports: DataFrame,
    calls: DataFrame,
    runs: DataFrame,
    out: str,
    n: int = 16,
    model: str = DEFAULT_MODEL,
    max_lots: int | None = None,
) -> DataFrame:
    """Structure the reports lot by lot under ``out``, skipping lots already finished.

    The inputs are first written once, partitioned by lot, so each lot reads only its own share of
    both tables. Each lot is written to a fresh folder ``out/lotes/lote=<i>/<attempt>``; only after the
    write commits is the lot recorded in ``out/manifest``. A stopped run leaves at most one
    unrecorded folder, which is never read; the restart writes that lot again to a new folder.
    ``max_lots`` limits the lots written by this call (a planned stop). Lots run one after
    another, which bounds the concurrent work to one lot's tasks. Returns the finished rows.
    """
    manifest = f"{out}/manifest"
    done = completed_units(spark, manifest)

    def record(unit: int, folder: str) -> None:
        row = spark.createDataFrame([(unit, folder, dt.datetime.now(dt.timezone.utc))], MANIFEST_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(manifest)
        done[unit] = folder

    inputs = {"laudos": reports.select(*REPORT_COLUMNS), "respostas": calls.filter(F.col("modelo") == F.lit(model))}
    if INPUTS not in done:
        folder = f"{out}/entrada/{uuid.uuid4().hex}"
        for name, df in inputs.items():
            df.withColumn("lote", lot_of(n)).write.mode("errorifexists").partitionBy("lote").parquet(f"{folder}/{name}")
        record(INPUTS, folder)

    def share(name: str, lot: int) -> DataFrame:
        schema = T.StructType([*inputs[name].schema.fields, T.StructField("lote", T.IntegerType())])
        return spark.read.schema(schema).parquet(f"{done[INPUTS]}/{name}").filter(F.col("lote") == lot).drop("lote")

    written = 0
    for lot in range(n):
        if lot in done:
            continue
        if max_lots is not None and written >= max_lots:
            break
        result = structure_reports(share("laudos", lot), share("respostas", lot), runs, model).withColumn("lote", F.lit(lot))
        folder = f"{out}/lotes/lote={lot}/{uuid.uuid4().hex}"
        result.write.mode("errorifexists").parquet(folder)
        record(lot, folder)
        written += 1
    return read_lots(spark, out)


def read_lots(spark: SparkSession, out: str) -> DataFrame:
    """The rows of every finished lot under ``out``."""
    done = completed_units(spark, f"{out}/manifest")
    schema = structure_schema().add("lote", T.IntegerType())
    paths = [done[k] for k in sorted(done) if k != INPUTS]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def structure_schema() -> T.StructType:
    """Schema of the results table."""
    fields = [T.StructField(c, T.StringType()) for c in REPORT_COLUMNS]
    fields += [
        T.StructField("dt_processamento", T.TimestampType()),
        T.StructField("processamento_sucesso", T.BooleanType()),
        T.StructField("laudo_estruturado", T.StringType()),
        T.StructField("modelo_llm", T.StringType()),
        T.StructField("erro_processamento", T.StringType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("birads", T.StringType()),
        T.StructField("acr", T.StringType()),
        T.StructField("num_achados", T.IntegerType()),
        T.StructField("lateralidade", T.StringType()),
        T.StructField("comparacao_disponivel", T.BooleanType()),
        T.StructField("confianca_media", T.DoubleType()),
        T.StructField("confianca_minima", T.DoubleType()),
        T.StructField("tempo_processamento_s", T.DoubleType()),
    ]
    return T.StructType(fields)


EXPORT_RESULT_COLUMNS = ("nome_arquivo", "linha") + RESULT_COLUMNS


def structure_records(records: DataFrame, results: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Structure the records of CSV export files exactly as report rows are.

    ``results`` are the parsed calls (see :func:`~laudex.plans.structure.call_results`). Records of different files never merge: the file name and record number travel with each
    row through the plan.
    """
    keep = REPORT_COLUMNS + ("nome_arquivo", "linha")
    return attach_results(records, results, model, keep=keep).select(*EXPORT_RESULT_COLUMNS)


def export_contract(records: DataFrame) -> DataFrame:
    """Per file, visit ids that are null or repeated within the file, with their counts."""
    counts = records.groupBy("nome_arquivo", ID_COL).agg(F.count(F.lit(1)).alias("ocorrencias"))
    bad = counts.filter(F.col(ID_COL).isNull() | (F.col("ocorrencias") > 1))
    return bad.withColumn(
        "motivo", F.when(F.col(ID_COL).isNull(), F.lit("nulo")).otherwise(F.lit("duplicado"))
    )


def append_exports(
    spark: SparkSession,
    exports: DataFrame,
    calls: DataFrame,
    runs: DataFrame,
    table: str,
    model: str = DEFAULT_MODEL,
) -> tuple[DataFrame, DataFrame]:
    """Append each not-yet-loaded export file's structured rows to the results table at ``table``.

    A file counts as loaded once its rows are committed, or, where it gives no rows, once its name
    is recorded in ``table/_arquivos``; loaded files are skipped, so loading the same files again, one at a
    time or all at once, gives the same table, and earlier rows are never touched. Each new
    file's input contract is checked and the offending ids appended to ``table/_contrato``
    without stopping the load. Returns the whole table and this load's offending ids.
    """
    loaded = f"{table}/_arquivos"
    seen = read_if_present(spark, loaded)
    # A load that stopped after its rows were committed is known by the rows themselves.
    rows = read_if_present(spark, f"{table}/linhas")
    if rows is not None:
        named = rows.select("nome_arquivo").distinct()
        seen = named if seen is None else seen.select("nome_arquivo").unionByName(named)
    fresh = exports if seen is None else exports.join(seen.select("nome_arquivo"), "nome_arquivo", "left_anti")
    fresh = fresh.select("nome_arquivo", "exportado_em", "conteudo")
    records = sinks.materialize_once(csv_scan(fresh), f"{table}/_lidos/{uuid.uuid4().hex}")
    bad = export_contract(records)
    bad.write.mode("append").parquet(f"{table}/_contrato")
    structure_records(records, call_results(calls_of(records, calls), runs, model), model).write.mode("append").parquet(f"{table}/linhas")
    fresh.select("nome_arquivo", "exportado_em").write.mode("append").parquet(loaded)
    return spark.read.parquet(f"{table}/linhas"), bad


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
