"""Lists for the clinic's staff: recalls, missed suspicious exams, unfounded facts, monthly figures.

All of them read the reports with the outcome of their model call. What they need from the
structured document is read on the call side, where it is already parsed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laudex.functions import jsonv
from laudex.functions.jsonv import at
from laudex.functions.rules import birads_from_text
from laudex.operators.fields import SETTING_PATH
from laudex.plans.analytics import is_suspicious, percent
from laudex.plans.structure import structure_reports
from laudex.sources.tables import ID_COL, ORDER_COL, TEXT_COL
from laudex.spec import FINDINGS_KEY

FOLLOW_UP_PATH = ("categorias_diagnosticas_conclusao_laudo", "detalhamento")
#: The largest difference, in mm, between a length in the document and one in the text.
LENGTH_TOLERANCE = 0.5

_NUMBER = r"([0-9]+(?:[.,][0-9]+)?)"
# A number before "mm" or "cm", or before "x" and further such numbers, as in "12 x 25 mm".
LENGTH_PATTERN = rf"(?iU){_NUMBER}(?=\s*(?:x\s*[0-9]+(?:[.,][0-9]+)?\s*)*([mc]m))"
DOSE_PATTERN = rf"(?iU){_NUMBER}\s*mGy"


def exam_date(text: Column) -> Column:
    """The date of an exam typed as ``dd/MM/yyyy`` or ``yyyy-MM-dd``, with or without a time of day.

    Other forms and days that do not exist are null.
    """
    day = F.regexp_extract(text, r"(?U)^\s*([0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?:\s+[0-9]{2}:[0-9]{2})?\s*\z", 1)
    return F.when(day.contains("/"), F.try_to_date(day, "dd/MM/yyyy")).when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def _follow_up(doc: Column) -> Column:
    """What the document says about the time to the next exam, for each group of categories."""
    months = at(doc, *FOLLOW_UP_PATH, "categoria_1_2_seguimento_meses")
    number, text = jsonv.as_double(months), jsonv.as_string(months)
    routine = F.when((number == 12) | (text == "12"), 12).when((number == 24) | (text == "24"), 24)
    early = F.when(jsonv.as_string(at(doc, *FOLLOW_UP_PATH, "categoria_3_conduta")) == "seguimento_6_meses", 6)
    return F.struct(routine.alias("routine"), early.alias("early"))


def followup_due(reports: DataFrame, calls: DataFrame, runs: DataFrame) -> DataFrame:
    """When each structured exam's patient is due again.

    Categories 0, 4 and 5 need action now and are due on the day of the exam. The others follow
    the document; an exam without an interval or a date stays in the list without a due date.
    """
    found = structure_reports(reports, calls, runs, fields=("birads",), extra={"_next": _follow_up(F.col("_doc"))})
    birads = F.col("birads")
    months = F.when(birads.isin("0", "4", "5"), 0).when(birads.isin("1", "2"), F.col("_next.routine")).when(birads == "3", F.col("_next.early"))
    dated = found.where("processamento_sucesso").select(
        ID_COL, ORDER_COL, "birads", exam_date(F.col("DT_PROCEDIMENTO_REALIZADO")).alias("data_exame"), months.cast("int").alias("meses")
    )
    return dated.distinct().withColumn("data_retorno", F.add_months("data_exame", F.col("meses")))


def missed_suspicious(results: DataFrame) -> DataFrame:
    """Reports that state BI-RADS 4 or 5 in words, while their results row is not listed as suspicious."""
    reason = (
        F.when(~F.col("processamento_sucesso"), F.lit("falha"))
        .when(F.col("birads").isNull(), F.lit("sem_categoria"))
        .when(~F.col("birads").isin(*"0123456"), F.lit("categoria_invalida"))
        .otherwise(F.lit("categoria_diferente"))
    )
    listed = F.coalesce(is_suspicious(), F.lit(False))
    stated = results.where(~listed).withColumn("birads_texto", birads_from_text(F.col(TEXT_COL)))
    return stated.where(is_suspicious(F.col("birads_texto"))).select(
        ID_COL, ORDER_COL, TEXT_COL, "birads_texto", "birads", "error_kind", reason.alias("motivo")
    )


def _facts(doc: Column) -> Column:
    """The document's lengths, dose and conclusion, with their paths."""

    def fact(kind: str, path: Column, value: Column) -> Column:
        number = jsonv.as_double(value)
        text = jsonv.as_string(value)
        shown = F.when(number.isNotNull(), jsonv.as_scalar_text(value)).otherwise(jsonv.compact(value))
        return F.struct(F.lit(kind).alias("kind"), path.alias("caminho"), shown.alias("valor"), number.alias("number"), text.alias("text"))

    def lengths(*keys: str) -> Column:
        def of(finding: Column, i: Column) -> Column:
            path = F.concat(F.lit(f"$.{FINDINGS_KEY}["), i.cast("string"), F.lit("]." + ".".join(keys)))
            return fact("length", path, at(finding, *keys))

        found = F.transform(jsonv.as_array(at(doc, FINDINGS_KEY)), of)
        return F.coalesce(found, F.array().cast("array<struct<kind:string,caminho:string,valor:string,number:double,text:string>>"))

    single = F.array(
        fact("dose", F.lit("$.tecnica.dose_radiacao_mGy"), at(doc, "tecnica", "dose_radiacao_mGy")),
        fact("conclusion", F.lit("$.conclusoes_texto_livre.texto"), at(doc, "conclusoes_texto_livre", "texto")),
    )
    everything = F.concat(lengths("tamanho", "maior_diametro_mm"), lengths("localizacao", "distancia_mamilo_mm"), single)
    return F.filter(everything, lambda f: F.when(f["kind"] == "conclusion", ~jsonv.is_blank(f["text"])).otherwise(f["number"].isNotNull()))


@F.pandas_udf(T.BooleanType())
def _holds(text: pd.Series, part: pd.Series) -> pd.Series:
    """Whether a text holds a part, without white space, in any case and Unicode composition."""

    def plain(value: str | None) -> str:
        return "".join(unicodedata.normalize("NFC", (value or "").lower()).split())

    return pd.Series([p is None or plain(p) in plain(t) for t, p in zip(text, part)], dtype=bool)


def _numbers(texts: Column) -> Column:
    return F.transform(texts, lambda t: F.replace(t, F.lit(","), F.lit(".")).cast("double"))


def ungrounded_facts(reports: DataFrame, calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Lengths, doses and conclusions of structured documents that the report text does not contain.

    One row per value: the exam's keys, ``caminho`` (its path in the document) and ``valor``.
    A length counts as contained within ``LENGTH_TOLERANCE``, a dose if a number before "mGy" is equal, and a
    conclusion if its characters other than white space follow each other in the text.
    """
    found = structure_reports(reports, calls, runs, fields=(), extra={"_facts": _facts(F.col("_doc"))})
    rows = found.where(F.col("processamento_sucesso") & (F.size("_facts") > 0)).select(ID_COL, ORDER_COL, TEXT_COL, "_facts")
    text = F.col(TEXT_COL)
    units = F.regexp_extract_all(text, F.lit(LENGTH_PATTERN), 2)
    lengths = F.zip_with(_numbers(F.regexp_extract_all(text, F.lit(LENGTH_PATTERN), 1)), units, lambda n, u: F.when(F.lower(u) == "cm", n * 10).otherwise(n))
    conclusion = F.element_at(F.filter("_facts", lambda f: f["kind"] == "conclusion"), 1)
    conclusion = F.when(F.exists("_facts", lambda f: f["kind"] == "conclusion"), conclusion["text"])
    judged = rows.withColumn("_held", _holds(text, conclusion))
    judged = jsonv.fenced(judged, {"_lengths": lengths, "_doses": _numbers(F.regexp_extract_all(text, F.lit(DOSE_PATTERN), 1))})

    def supported(fact: Column) -> Column:
        # The small addition makes up for binary fractions at the bounds.
        near = F.exists("_lengths", lambda n: F.abs(n - fact["number"]) <= LENGTH_TOLERANCE + 1e-9)
        equal = F.exists("_doses", lambda n: n == fact["number"])
        return F.when(fact["kind"] == "length", near).when(fact["kind"] == "dose", equal).otherwise(F.col("_held"))

    open_ = judged.select(ID_COL, ORDER_COL, F.explode(F.filter("_facts", lambda f: ~supported(f))).alias("_f"))
    return open_.select(ID_COL, ORDER_COL, "_f.caminho", "_f.valor")


def service_audit(reports: DataFrame, calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Exams, recalls, suspicious results and dense breasts per exam month and setting.

    Equal report rows count once. They are compared by a digest of the text, so the texts
    themselves are not shuffled.
    """
    written = reports.where(~jsonv.is_blank(F.col(TEXT_COL)))
    exams = written.withColumn(TEXT_COL, F.sha2(TEXT_COL, 256)).distinct()
    setting = jsonv.as_scalar_text(at(F.col("_doc"), *SETTING_PATH))
    found = structure_reports(exams, calls, runs, fields=("birads", "acr"), extra={"setting": setting}).where("processamento_sucesso")
    month = F.trunc(exam_date(F.col("DT_PROCEDIMENTO_REALIZADO")), "month").alias("mes")
    grouped = found.groupBy(month, "setting").agg(
        F.count("*").alias("exames"),
        F.count_if(F.col("birads") == "0").alias("reconvocados"),
        F.count_if(is_suspicious()).alias("suspeitos"),
        F.count_if(F.col("acr").isin("C", "D")).alias("densas"),
    )
    return grouped.withColumn("taxa_reconvocacao_pct", percent(F.col("reconvocados"), F.col("exames")))
