"""One results table over time: a first load, then export files as they are delivered.

Each load is written to a folder of its own, its rows beside the list of its files. One small
manifest file then names the folder, and only named folders belong to the table. So a file's rows
and its record as loaded appear together or not at all, and earlier rows are never touched. A load
that was stopped leaves a folder that nothing reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laudex.plans.analytics import is_suspicious
from laudex.plans.reports import calls_of, read_if_present, structure_records, structure_schema
from laudex.plans.structure import DEFAULT_MODEL, call_results, structure_reports
from laudex.sources.csv_text import csv_problems, csv_scan
from laudex.sources.sinks import materialize_once
from laudex.sources.tables import ID_COL, ORDER_COL

FILE_SCHEMA = "nome_arquivo string, exportado_em timestamp, problemas array<string>"


def _folders(spark: SparkSession, table: str) -> list[str]:
    """The folders of all finished loads; one short row for each load."""
    manifest = read_if_present(spark, f"{table}/manifest")
    return [] if manifest is None else sorted(r["caminho"] for r in manifest.collect())


def _rows_schema() -> T.StructType:
    tags = [T.StructField("nome_arquivo", T.StringType()), T.StructField("linha", T.IntegerType())]
    return T.StructType([*tags, *structure_schema().fields])


def _read(spark: SparkSession, table: str, part: str, schema: T.StructType | str) -> DataFrame:
    paths = [f"{folder}/{part}" for folder in _folders(spark, table)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The results rows of all finished loads; those of the first load have no ``nome_arquivo``."""
    return _read(spark, table, "linhas", _rows_schema())


def read_files(spark: SparkSession, table: str) -> DataFrame:
    """The loaded files, with the problems found in each (see :func:`~laudex.sources.csv_text.csv_problems`)."""
    return _read(spark, table, "arquivos", FILE_SCHEMA)


def _commit(rows: DataFrame, files: DataFrame, table: str) -> None:
    folder = f"{table}/cargas/{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/linhas")
    files.write.parquet(f"{folder}/arquivos")
    rows.sparkSession.createDataFrame([(folder,)], "caminho string").coalesce(1).write.mode("append").parquet(f"{table}/manifest")


def first_load(reports: DataFrame, calls: DataFrame, runs: DataFrame, table: str, model: str = DEFAULT_MODEL) -> None:
    """Start the table at the path ``table`` with the report table's rows; an existing table is left as it is."""
    spark = reports.sparkSession
    if _folders(spark, table):
        return
    rows = structure_reports(reports, calls, runs, model)
    untagged = rows.select(F.lit(None).cast("string").alias("nome_arquivo"), F.lit(None).cast("int").alias("linha"), "*")
    _commit(untagged, spark.createDataFrame([], FILE_SCHEMA), table)


def deliver(exports: DataFrame, calls: DataFrame, runs: DataFrame, table: str, model: str = DEFAULT_MODEL) -> None:
    """Append the structured records of the export files that the table does not hold yet.

    Files are known by their exact name. A file without data records is recorded too, and a file that
    lacks a required column is loaded and reported in :func:`read_files`. One writer at a time.
    """
    spark = exports.sparkSession
    fresh = exports.join(read_files(spark, table).select("nome_arquivo"), "nome_arquivo", "left_anti")
    if fresh.isEmpty():
        return
    records = materialize_once(csv_scan(fresh), f"{table}/lidos/{uuid.uuid4().hex}")
    rows = structure_records(records, call_results(calls_of(records, calls), runs, model), model)
    problems = csv_problems(fresh).groupBy("nome_arquivo").agg(F.array_sort(F.collect_set("problema")).alias("problemas"))
    files = fresh.select("nome_arquivo", "exportado_em").join(problems, "nome_arquivo", "left")
    _commit(rows, files, table)


def load_report(spark: SparkSession, table: str) -> DataFrame:
    """What each load added: the first one (``nome_arquivo`` null), then each file in order of export.

    ``ja_existentes`` counts the rows whose exam an earlier load holds already, and ``acumulado``
    the table's rows once the load was in. Rows are counted by exam and load first, so that the exams'
    windows see one row for each load, whatever the number of repeated rows.
    """
    first = spark.range(1).select(F.lit(None).cast("string").alias("nome_arquivo"), F.lit(None).cast("timestamp").alias("exportado_em"))
    files = first.unionByName(read_files(spark, table).select("nome_arquivo", "exportado_em"))
    # One row for each file; only the files' totals are ever put in a single order.
    order = Window.orderBy(F.col("nome_arquivo").isNotNull(), "exportado_em", "nome_arquivo")
    loads = files.withColumn("carga", F.row_number().over(order))
    numbers = loads.select(F.col("nome_arquivo").alias("_file"), "carga")
    counted = read_table(spark, table).groupBy("nome_arquivo", ID_COL, ORDER_COL).agg(
        F.count("*").alias("linhas"),
        F.count_if("processamento_sucesso").alias("sucessos"),
        F.count_if(F.col("processamento_sucesso") & is_suspicious()).alias("suspeitos"),
    )
    counted = counted.join(numbers, F.col("nome_arquivo").eqNullSafe(F.col("_file"))).drop("nome_arquivo", "_file")
    known = F.col(ID_COL).isNotNull() & F.col(ORDER_COL).isNotNull()
    earlier = F.col("carga") > F.min("carga").over(Window.partitionBy(ID_COL, ORDER_COL))
    seen = counted.where(known).withColumn("ja_existentes", F.when(earlier, F.col("linhas")).otherwise(0))
    seen = seen.unionByName(counted.where(~known).withColumn("ja_existentes", F.lit(0).cast("long")))
    sums = ("linhas", "sucessos", "suspeitos", "ja_existentes")
    totals = seen.groupBy("carga").agg(*[F.sum(c).alias(c) for c in sums])
    full = loads.join(totals, "carga", "left").fillna(0, subset=list(sums))
    return full.select(
        "nome_arquivo", "linhas", "sucessos", (F.col("linhas") - F.col("sucessos")).alias("falhas"), "suspeitos", "ja_existentes",
        F.sum("linhas").over(Window.orderBy("carga")).alias("acumulado"),
    )
