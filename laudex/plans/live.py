"""Live loads: call the model for each report, keep every finished reply, and keep one results table.

Every row gets a number of its own when a load starts, and its reply is stored under that number. So rows
without an order number, and different texts under one exam key, get the reply to their own text.

Replies are written by many tasks in one job, a lot of reports in each. A task's replies are in the journal as
soon as it ends. A load that was stopped reads them back and only sends what has no reply yet.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laudex import session
from laudex.functions import jsonv
from laudex.operators.envelope import with_envelope
from laudex.operators.extract import CALL_OUTPUT, Client, ExtractionSpec, llm_extract
from laudex.operators.fields import confidence_columns, key_field_columns
from laudex.plans import analytics
from laudex.plans.reports import read_if_present
from laudex.plans.structure import DERIVED_FIELDS, RESULT_COLUMNS
from laudex.sources import loads, sinks
from laudex.sources.tables import REPORT_COLUMNS, TEXT_COL

ROW = "_row"
#: A task's replies join the journal when the task ends, not when the whole job does.
BY_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
METADATA = "metadados"


def numbered_rows(reports: DataFrame, folder: str) -> DataFrame:
    """The reports with a number for each row, written once; a restart finds the same numbers."""
    spark = reports.sparkSession
    ready = read_if_present(spark, f"{folder}/pronto")
    if ready is None:
        path = f"{folder}/linhas-{uuid.uuid4().hex}"
        sinks.materialize_once(reports.withColumn(ROW, F.monotonically_increasing_id()), path)
        spark.createDataFrame([(path,)], "caminho string").coalesce(1).write.parquet(f"{folder}/pronto")
        ready = read_if_present(spark, f"{folder}/pronto")
    return spark.read.parquet(ready.first()["caminho"])


def _journal(spark: SparkSession, folder: str) -> DataFrame | None:
    # A load that was stopped early leaves a folder without files, which has no schema of its own.
    return read_if_present(spark, folder, f"{ROW} long, {CALL_OUTPUT}")


def _sent(spark: SparkSession, journal: str) -> int:
    """How many rows have a reply in a load's journal; reads no reply."""
    return _journal(spark, f"{journal}/respostas").select(ROW).distinct().count()


def ask_once(rows: DataFrame, folder: str, ask: Callable[[DataFrame], DataFrame], lot_size: int) -> DataFrame:
    """The journal of replies in ``folder``, after asking for every row with text that has none yet.

    ``ask`` turns rows into replies with their row numbers (see :func:`~laudex.operators.extract.llm_extract`).
    One task sends about ``lot_size`` reports, so no more calls than that are lost with a task.
    """
    spark = rows.sparkSession
    open_rows = rows.where(~jsonv.is_blank(F.col(TEXT_COL)))
    journal = _journal(spark, folder)
    if journal is not None:
        open_rows = open_rows.join(journal.select(ROW), ROW, "left_anti")
    waiting = open_rows.count()
    if waiting or journal is None:
        lots = open_rows.repartition(waiting // max(1, lot_size) + 1, ROW)
        ask(lots).write.mode("append").options(**BY_TASK).parquet(folder)
    # A task whose end went unnoticed may have been run again; its first replies count.
    first = Window.partitionBy(ROW).orderBy("chamado_em", "resposta", "erro_chamada")
    return _journal(spark, folder).withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")


def structure_replies(rows: DataFrame, replies: DataFrame, model: str, at: dt.datetime) -> DataFrame:
    """The results table's rows for reports and the replies under their row numbers.

    Report columns that ``rows`` lacks are null. All its other columns follow the results; one that is
    named like a result has ``_entrada`` added to its name.
    """
    inputs = [c for c in rows.columns if c != ROW]
    text = F.col(f"_in.{TEXT_COL}")
    packed = rows.select(ROW, F.struct(*[F.col(f"`{c}`") for c in inputs]).alias("_in"))
    joined = packed.join(replies.select(ROW, "latencia_s", "processado_em", "resposta", "erro_chamada"), ROW, "left")
    env = with_envelope(joined.withColumn("_blank", jsonv.is_blank(text)), blank="_blank")
    values = key_field_columns(F.col("_doc")) | confidence_columns(F.col("_doc"))
    full = jsonv.fenced(env, {c: F.when(F.col("sucesso"), values[c]) for c in DERIVED_FIELDS})
    result = {c: F.col(f"_in.`{c}`") if c in inputs else F.lit(None).cast("string") for c in REPORT_COLUMNS} | {
        "dt_processamento": F.coalesce("processado_em", F.lit(at)),
        "processamento_sucesso": F.col("sucesso"),
        "laudo_estruturado": F.col("laudo_estruturado"),
        "modelo_llm": F.lit(model),
        "erro_processamento": F.col("erro"),
        "error_kind": F.col("error_kind"),
        **{c: F.col(c) for c in DERIVED_FIELDS},
        "tempo_processamento_s": F.col("latencia_s"),
    }
    taken = {c.lower() for c in (*RESULT_COLUMNS, loads.LOAD, loads.PART)}
    others = [F.col(f"_in.`{c}`").alias(f"{c}_entrada" if c.lower() in taken else c) for c in inputs if c not in REPORT_COLUMNS]
    return full.select(*[result[c].alias(c) for c in RESULT_COLUMNS], *others)


@dataclass(frozen=True)
class LiveTable:
    """A results table that a live model fills: where it is, whom to ask, and how much at a time.

    ``table`` is its name in the catalog, and ``location`` the shared folder for its files and journals.
    ``at`` is the processing time of rows whose reply names none. ``metadata`` may add a column
    :data:`METADATA` to the rows, which the client then gets with each request; the number of the attempt is
    its second argument.
    """

    table: str
    location: str
    spec: ExtractionSpec
    client_factory: Callable[[], Client]
    lot_size: int = 500
    at: dt.datetime | None = None
    metadata: Callable[[DataFrame, int], DataFrame] | None = None

    def _replies(self, rows: DataFrame, journal: str, attempt: int) -> DataFrame:
        def ask(lots: DataFrame) -> DataFrame:
            return llm_extract(lots, self.spec, self.client_factory, keys=(ROW,), metadata=METADATA if self.metadata else None, attempt=attempt)

        return ask_once(self.metadata(rows, attempt) if self.metadata else rows, f"{journal}/respostas", ask, self.lot_size)

    def read(self, spark: SparkSession) -> DataFrame:
        """The saved table, by name."""
        return spark.table(self.table)

    def summary(self, spark: SparkSession) -> DataFrame:
        """The saved table summed up for its statistics (see :func:`~laudex.plans.analytics.summarise`), by load.

        The summary of each part of a load is kept. Only parts that are new or were mended are read again.
        """
        parts = []
        for (load, _), folder in sorted(loads.loads_of(spark, self.table).items()):
            kept = f"{self.location}/resumos/{session.text_key(folder)}"
            if not sinks.has_table(spark, kept):
                sinks.table_overwrite(analytics.summarise(spark.read.parquet(folder)).coalesce(1), kept)
            parts.append(sinks.table_scan(spark, kept).withColumn(loads.LOAD, F.lit(load)))
        if not parts:
            raise ValueError(f"the table {self.table} holds no loads yet")
        return reduce(DataFrame.unionByName, parts)

    def load(self, reports: DataFrame, name: str = "primeira", replace: bool = False) -> int:
        """Structure ``reports`` and save them as the load ``name``; returns how many were sent to the model.

        A load that the table holds already is left as it is, unless it is to ``replace`` the whole table.
        The same rows under the same name share a journal, so no restart repeats a finished call.
        """
        spark = reports.sparkSession
        journal = f"{self.location}/diario/{session.content_key(reports)}-{session.text_key(name, self.spec.model)}"
        rows = numbered_rows(reports, journal)
        replies = self._replies(rows, journal, 1)
        if replace or name not in {load for load, _ in loads.loads_of(spark, self.table)}:
            at = self.at or dt.datetime.now(dt.timezone.utc)
            results = structure_replies(rows, replies, self.spec.model, at)
            loads.save_load(results, self.table, name, f"{self.location}/dados", "processamento_sucesso", replace)
        return _sent(spark, journal)

    def retry_failed(self, spark: SparkSession, attempt: int = 2) -> int:
        """Send all failed reports with a text again; returns how many were sent.

        A reply takes the place of the row's earlier result, whether it succeeds or not; a row for which the
        service has no answer stays as it is. Only the parts of the table that hold failed rows are written.
        A stopped retry goes on with the loads that it has not mended yet, if called with the same ``attempt``.
        """
        sent = 0
        for (load, part), folder in sorted(loads.loads_of(spark, self.table).items()):
            if part != loads.FAILED:
                continue
            # The folder that a retry writes names its journal, so a load is known to be mended by its folder.
            done = re.search(f"/tentativa-{attempt}-([0-9a-f]+)/", folder)
            key = done[1] if done else session.text_key(folder, str(attempt), self.spec.model)
            journal = f"{self.location}/diario/{key}"
            if not done:
                before = spark.table(self.table).where((F.col(loads.LOAD) == load) & (F.col(loads.PART) == part))
                rows = numbered_rows(before.drop(loads.LOAD, loads.PART), journal)
                answered = self._replies(rows.where("not processamento_sucesso"), journal, attempt)
                answered = answered.where("resposta is not null or erro_chamada is not null")
                inputs = [c for c in rows.columns if c not in RESULT_COLUMNS or c in REPORT_COLUMNS]
                again = rows.select(*inputs).join(answered.select(ROW), ROW, "left_semi")
                new = structure_replies(again, answered, self.spec.model, self.at or dt.datetime.now(dt.timezone.utc))
                kept = rows.join(answered.select(ROW), ROW, "left_anti").drop(ROW)
                loads.mend_load(kept.unionByName(new), self.table, load, f"{self.location}/dados/tentativa-{attempt}-{key}/{uuid.uuid4().hex}")
            sent += _sent(spark, journal)
        return sent


def live_run(
    reports: DataFrame, spec: ExtractionSpec, client_factory: Callable[[], Client], table: str, location: str, lot_size: int = 500
) -> DataFrame:
    """Call a live model once for each row with text, and save the results as ``table`` in place of an older one.

    Returns the saved table, read by name. :class:`LiveTable` does the same and can also add later loads
    and send failed reports again.
    """
    live = LiveTable(table, location, spec, client_factory, lot_size)
    live.load(reports, replace=True)
    return live.read(reports.sparkSession)
