"""Readers for the report table, the model-call log, the run table and raw CSV exports.

Every reader takes an explicit schema, so a read never infers types: visit ids such as ``007``
keep their leading zeros and a column that happens to look numeric stays a string. Parquet
readers only name the schema; Spark still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_COLUMNS = (
    "CD_ATENDIMENTO",
    "DS_LAUDO_MEDICO",
    "NM_PROCEDIMENTO",
    "CD_OCORRENCIA",
    "CD_ORDEM",
    "CD_PROCEDIMENTO",
    "DT_PROCEDIMENTO_REALIZADO",
)
ID_COL = "CD_ATENDIMENTO"
TEXT_COL = "DS_LAUDO_MEDICO"
ORDER_COL = "CD_ORDEM"

REPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REPORT_COLUMNS])

CALL_SCHEMA = T.StructType(
    [
        T.StructField("id_chamada", T.LongType(), True),
        T.StructField("id_execucao", T.LongType(), True),
        T.StructField("CD_ATENDIMENTO", T.StringType(), True),
        T.StructField("CD_ORDEM", T.StringType(), True),
        T.StructField("modelo", T.StringType(), True),
        T.StructField("tentativa", T.IntegerType(), True),
        T.StructField("chamado_em", T.TimestampType(), True),
        T.StructField("latencia_s", T.DoubleType(), True),
        T.StructField("resposta", T.StringType(), True),
        T.StructField("erro_chamada", T.StringType(), True),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("id_execucao", T.LongType(), True),
        T.StructField("modelo", T.StringType(), True),
        T.StructField("tipo", T.StringType(), True),
        T.StructField("modo", T.StringType(), True),
        T.StructField("iniciada_em", T.TimestampType(), True),
        T.StructField("finalizada_em", T.TimestampType(), True),
        T.StructField("temperatura", T.DoubleType(), True),
        T.StructField("max_tokens", T.IntegerType(), True),
        T.StructField("tamanho_lote", T.IntegerType(), True),
        T.StructField("tabela_destino", T.StringType(), True),
    ]
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("nome_arquivo", T.StringType(), True),
        T.StructField("exportado_em", T.TimestampType(), True),
        T.StructField("conteudo", T.StringType(), True),
    ]
)


def _table(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_reports(spark: SparkSession, base: str) -> DataFrame:
    """The report table ``laudos`` with all seven columns as strings."""
    return _table(spark, base, "laudos", REPORT_SCHEMA)


def read_calls(spark: SparkSession, base: str) -> DataFrame:
    """The model-call log ``respostas``."""
    return _table(spark, base, "respostas", CALL_SCHEMA)


def read_runs(spark: SparkSession, base: str) -> DataFrame:
    """The processing-run table ``execucoes``."""
    return _table(spark, base, "execucoes", RUN_SCHEMA)


def read_exports(spark: SparkSession, base: str) -> DataFrame:
    """The raw CSV export files ``exportacoes``, one row per file."""
    return _table(spark, base, "exportacoes", EXPORT_SCHEMA)


def read_outside_reports(spark: SparkSession, base: str) -> DataFrame:
    """Reports sent in by outside clinics, ``laudos_externos``: a report number, the exam's key and the text."""
    columns = [ID_COL, ORDER_COL, TEXT_COL]
    schema = T.StructType([T.StructField("id_laudo", T.LongType()), *[T.StructField(c, T.StringType()) for c in columns]])
    return _table(spark, base, "laudos_externos", schema)
