"""Structuring reports without a model: the template filled from the rules over the report text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.functions import jsonv
from laudex.functions.rules import birads_from_text, conclusion_from_text, density_from_text
from laudex.functions.wording import composed
from laudex.operators.envelope import BLANK_MESSAGE
from laudex.operators.fields import ACR_PATH, BIRADS_PATH, LATERALITY_PATH, SETTING_PATH
from laudex.operators.normalize import setting, technique, with_findings
from laudex.operators.validate import error_count, violations
from laudex.plans.structure import DEFAULT_AT, RESULT_COLUMNS
from laudex.sources.tables import ID_COL, REPORT_COLUMNS, TEXT_COL
from laudex.spec import FINDINGS_KEY, Spec, mammography, parse_notation

RULES = "regras"
#: Rules for single values. How values fit together is left to the physicians: an exam setting of "outro" has no text here.
CHECKED = ("shape", "types", "enums", "ranges")


def fill_template(template: dict, values: dict[tuple[str, ...], Column], path: tuple[str, ...] = ()) -> Column:
    """A struct with every key of a template, holding the ``values`` given by key path.

    All other leaves are null, and all other arrays are empty.
    """
    filled = []
    for key, note in template.items():
        here = (*path, key)
        if isinstance(note, dict):
            value = fill_template(note, values, here)
        elif isinstance(note, list):
            value = F.coalesce(values[here], F.array()) if here in values else F.array().cast("array<string>")
        else:
            kind = {"boolean": "boolean", "float": "double", "int": "int"}.get(parse_notation(here, note).kind, "string")
            value = values.get(here, F.lit(None)).cast(kind)
        filled.append(value.alias(key))
    return F.struct(*filled)


def structure_offline(reports: DataFrame, at: dt.datetime = DEFAULT_AT, spec: Spec | None = None) -> DataFrame:
    """One row for each report in the form of the results table, filled from its wording alone.

    ``reports`` needs the visit id, the order number and the text. Blank texts fail; all others succeed, with
    nulls where the rules find nothing. The rules are sure or silent, so there are no confidences.
    After the results columns come ``setting``, ``tem_erros_validacao`` (the document against the template) and the
    further columns of ``reports``.
    """
    spec = spec or mammography()
    others = [c for c in reports.columns if c not in REPORT_COLUMNS]
    rows = reports.select("*", *[F.lit(None).cast("string").alias(c) for c in REPORT_COLUMNS if c not in reports.columns])
    text, plain = F.col(TEXT_COL), F.col("_texto")
    rows = jsonv.fenced(rows, {"_texto": composed(text)})
    read = {
        "birads": birads_from_text(text),
        "acr": density_from_text(text),
        "_conclusao": conclusion_from_text(text),
        **{f"_t_{name}": value for name, value in technique(plain).items()},
        **{f"_s_{name}": value for name, value in setting(plain).items()},
    }
    rows = jsonv.fenced(with_findings(rows), read)
    findings = F.transform("_achados", lambda f, i: fill_template(spec.finding_template, {
        ("id_achado",): F.concat(F.lit("achado_"), (i + 1).cast("string")),
        ("tipo_achado",): f["tipo"],
        ("localizacao", "lateralidade"): f["lado"],
    }))
    document = fill_template(spec.template, {
        ("cd_atendimento",): F.col(ID_COL),
        BIRADS_PATH: F.col("birads"),
        ACR_PATH: F.col("acr"),
        LATERALITY_PATH: F.col("_t_lateralidade"),
        ("tecnica", "tipo_mamografia"): F.col("_t_tipo_mamografia"),
        ("tecnica", "dose_radiacao_mGy"): F.col("_t_dose_radiacao_mGy"),
        SETTING_PATH: F.col("_s_tipo"),
        ("anamnese_contexto_clinico", "questao_diagnostica"): F.col("_s_questao_diagnostica"),
        (FINDINGS_KEY,): findings,
        ("conclusoes_texto_livre", "texto"): F.col("_conclusao"),
    })
    blank = jsonv.is_blank(text)
    rows = rows.withColumn("laudo_estruturado", F.when(~blank, F.to_json(document, {"ignoreNullFields": "false"})))
    known = {
        "dt_processamento": F.lit(at),
        "processamento_sucesso": ~blank,
        "laudo_estruturado": F.col("laudo_estruturado"),
        "modelo_llm": F.lit(RULES),
        "erro_processamento": F.when(blank, F.lit(BLANK_MESSAGE)),
        "error_kind": F.when(blank, F.lit("blank")),
        "birads": F.when(~blank, F.col("birads")),
        "acr": F.when(~blank, F.col("acr")),
        "num_achados": F.when(~blank, F.coalesce(F.size("_achados"), F.lit(0))).cast("int"),
        "lateralidade": F.when(~blank, F.col("_t_lateralidade")),
        "comparacao_disponivel": F.lit(None).cast("boolean"),
    }
    return rows.select(
        *REPORT_COLUMNS,
        *[known.get(c, F.lit(None).cast("double")).alias(c) for c in RESULT_COLUMNS if c not in REPORT_COLUMNS],
        F.when(~blank, F.col("_s_tipo")).alias("setting"),
        (error_count(violations(F.col("laudo_estruturado"), spec, CHECKED)) > 0).alias("tem_erros_validacao"),
        *others,
    )
