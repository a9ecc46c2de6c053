"""From a logged model reply to the result envelope.

A reply goes through three checks, in order, and the first that fails names the error kind:

``call``
    the call raised (``erro_chamada`` set) or returned nothing;
``no_json``
    the reply holds no ``{ ... }`` span;
``bad_json``
    the span is not exactly one strictly valid JSON value.

Otherwise the call succeeds and the span, unchanged, is the structured document. The span is
parsed once into a variant (``_doc``) that later field reads share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.functions import jsonv

BLANK_MESSAGE = "Laudo vazio"
NO_REPLY_MESSAGE = "sem resposta"
NO_JSON_MESSAGE = "JSON não encontrado na resposta"
BAD_JSON_MESSAGE = "JSONDecodeError: JSON inválido na resposta"

ERROR_KINDS = ("blank", "call", "no_json", "bad_json")


def with_envelope(
    calls: DataFrame,
    reply: str = "resposta",
    call_error: str = "erro_chamada",
    blank: str | None = None,
) -> DataFrame:
    """Add ``_span``, ``_doc``, ``error_kind``, ``sucesso``, ``erro`` and ``laudo_estruturado``.

    ``blank`` names a boolean column marking rows whose report text is blank; those fail with
    kind ``blank`` and their reply, if any, is never looked at. The wrapped parse is its own
    projection so that the optimizer keeps one parse per row even though two expressions read it.
    """
    is_blank = F.col(blank) if blank else F.lit(False)
    failed_call = F.col(reply).isNull() | F.col(call_error).isNotNull()
    staged = calls.withColumn("_blank_row", is_blank).withColumn("_failed_call", failed_call)
    staged = jsonv.fenced(
        staged,
        {"_span": F.when(~F.col("_blank_row") & ~F.col("_failed_call"), jsonv.json_span(F.col(reply)))},
    )
    staged = jsonv.fenced(staged, {"_wrapped": jsonv.wrapped_parse(F.col("_span"))})
    staged = jsonv.fenced(staged, {"_doc": jsonv.strict_doc(F.col("_wrapped"), F.col("_span"))}).drop("_wrapped")
    kind = (
        F.when(F.col("_blank_row"), F.lit("blank"))
        .when(F.col("_failed_call"), F.lit("call"))
        .when(F.col("_span").isNull(), F.lit("no_json"))
        .when(F.col("_doc").isNull(), F.lit("bad_json"))
    )
    staged = staged.withColumn("error_kind", kind).drop("_failed_call", "_blank_row")
    return staged.select(
        "*",
        F.col("error_kind").isNull().alias("sucesso"),
        error_message(F.col("error_kind"), F.col(call_error)).alias("erro"),
        F.when(F.col("error_kind").isNull(), F.col("_span")).alias("laudo_estruturado"),
    )


def error_message(kind: Column, call_error: Column) -> Column:
    """The error text for an error kind; null on success."""
    return (
        F.when(kind == "blank", F.lit(BLANK_MESSAGE))
        .when(kind == "call", F.coalesce(call_error, F.lit(NO_REPLY_MESSAGE)))
        .when(kind == "no_json", F.lit(NO_JSON_MESSAGE))
        .when(kind == "bad_json", F.lit(BAD_JSON_MESSAGE))
    )


def json_span(calls: DataFrame) -> DataFrame:
    """Per logged reply: whether it holds a ``{ ... }`` span, and the span itself."""
    span = jsonv.json_span(F.col("resposta"))
    return calls.filter(F.col("resposta").isNotNull()).select(
        "id_chamada", span.isNotNull().alias("encontrado"), span.alias("json_span")
    )


def json_check(calls: DataFrame) -> DataFrame:
    """Per reply with a span: whether the span is exactly one strictly valid JSON value."""
    spans = calls.select("id_chamada", jsonv.json_span(F.col("resposta")).alias("_span"))
    spans = spans.filter(F.col("_span").isNotNull())
    spans = spans.withColumn("_wrapped", jsonv.wrapped_parse(F.col("_span")))
    return spans.select("id_chamada", jsonv.strict_doc(F.col("_wrapped"), F.col("_span")).isNotNull().alias("valido"))


def call_envelope(calls: DataFrame) -> DataFrame:
    """The result envelope of every logged call."""
    return with_envelope(calls).select(
        "id_chamada", "sucesso", "laudo_estruturado", "modelo", "erro", "error_kind"
    )


def call_telemetry(calls: DataFrame) -> DataFrame:
    """Latency, model, reply length, and the raw reply when it could not be parsed."""
    env = with_envelope(calls)
    return env.select(
        "id_chamada",
        "modelo",
        "latencia_s",
        F.length("resposta").cast("int").alias("tamanho_resposta"),
        F.when(F.col("error_kind").isin("no_json", "bad_json"), F.col("resposta")).alias(
            "resposta_bruta"
        ),
    )
