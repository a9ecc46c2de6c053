"""Structuring CSV export files as they arrive, with Structured Streaming.

Export files land in a folder as Parquet rows ``(nome_arquivo, exportado_em, conteudo)``; the
file source picks them up oldest first, many files per micro-batch, since each batch reads the chosen calls again. Each batch is parsed and
structured exactly like a batch load (a stream-static join against the chosen calls), and the
file sink appends it. The sink's commit log and the query checkpoint make every file's rows
land once: a stop and a restart from the checkpoint neither lose nor repeat a file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from laudex import session
from laudex.plans.reports import structure_records
from laudex.plans.structure import DEFAULT_MODEL, call_results
from laudex.sources.csv_text import csv_scan
from laudex.sources.sinks import materialize_once
from laudex.sources.tables import EXPORT_SCHEMA


#: Files that a stream takes at a time where more have arrived.
FILES_PER_BATCH = 1000


def start_export_stream(
    spark: SparkSession,
    landing: str,
    calls: DataFrame,
    runs: DataFrame,
    table: str,
    checkpoint: str,
    model: str = DEFAULT_MODEL,
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
):
    """Start the streaming load from ``landing`` into the Parquet table at ``table``.

    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps
    running and picks up new files as they land. The call log is parsed once, at the start, and
    each batch joins the stored outcome.
    """
    path = f"{session.work_path(spark, 'parsed_calls', table)}/{uuid.uuid4().hex}"
    parsed = materialize_once(call_results(calls, runs, model), path)
    source = (
        spark.readStream.schema(EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )
    rows = structure_records(csv_scan(source), parsed, model)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_structure_exports(
    spark: SparkSession,
    landing: str,
    calls: DataFrame,
    runs: DataFrame,
    table: str,
    checkpoint: str,
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Process every file that has arrived, wait for the stream to finish, read the table."""
    query = start_export_stream(spark, landing, calls, runs, table, checkpoint, model)
    query.awaitTermination()
    return spark.read.parquet(table)
