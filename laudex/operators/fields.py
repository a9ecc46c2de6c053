"""Fields read out of a parsed structured document (a ``VARIANT`` column).

The column builders (``*_columns``) are shared by the per-call operators below and by the
results-table plan, so a report row and its chosen call always agree on every derived value.
Reads are type-checked: a value of the wrong JSON type reads as null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.functions import jsonv
from laudex.functions.jsonv import at
from laudex.operators.envelope import with_envelope
from laudex.spec import FINDINGS_KEY, Spec, mammography

BIRADS_PATH = ("categorias_diagnosticas_conclusao_laudo", "categoria_birads")
ACR_PATH = ("padrao_parenquimatoso", "classificacao_ACR")
LATERALITY_PATH = ("tecnica", "lateralidade")
COMPARISON_PATH = ("comparacao_exames_previos", "disponivel")
SETTING_PATH = ("setting", "tipo")

# Confidence bands of the extraction instructions, highest first: (lower bound, label).
CONFIDENCE_BANDS = (
    (1.0, "explicito"),
    (0.8, "sinonimo"),
    (0.6, "ambiguo"),
    (0.4, "inferido"),
)
LOWEST_BAND = "incerto"


def finding_count(doc: Column) -> Column:
    """Number of findings when ``descricao_achados`` is an array, else 0."""
    arr = jsonv.as_array(at(doc, FINDINGS_KEY))
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0)).cast("int")


def key_field_columns(doc: Column) -> dict[str, Column]:
    """BI-RADS, density, laterality, prior comparison and finding count of a document."""
    return {
        "birads": jsonv.as_scalar_text(at(doc, *BIRADS_PATH)),
        "acr": jsonv.as_scalar_text(at(doc, *ACR_PATH)),
        "num_achados": finding_count(doc),
        "lateralidade": jsonv.as_scalar_text(at(doc, *LATERALITY_PATH)),
        "comparacao_disponivel": jsonv.as_boolean(at(doc, *COMPARISON_PATH)),
    }


def section_confidences(doc: Column, spec: Spec | None = None) -> Column:
    """Array of the sections' numeric confidences in template order; non-numbers are null."""
    spec = spec or mammography()
    return F.array(*[jsonv.as_double(at(doc, s, "confianca")) for s in spec.sections])


def confidence_columns(doc: Column, spec: Spec | None = None) -> dict[str, Column]:
    """Count, mean (0.0 when none) and minimum (null when none) of the numeric confidences."""
    values = F.filter(section_confidences(doc, spec), lambda x: x.isNotNull())
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return {
        "n_confiancas": n.cast("int"),
        "confianca_media": F.when(n > 0, total / n).otherwise(F.lit(0.0)),
        "confianca_minima": F.array_min(values),
    }


def _parsed(calls: DataFrame) -> DataFrame:
    return with_envelope(calls).filter(F.col("sucesso"))


def key_fields(calls: DataFrame) -> DataFrame:
    """Key fields of every successfully parsed reply."""
    cols = key_field_columns(F.col("_doc"))
    return _parsed(calls).select(
        "id_chamada",
        *[cols[c].alias(c) for c in ("birads", "acr", "lateralidade", "comparacao_disponivel", "num_achados")],
    )


def key_fields_extended(calls: DataFrame) -> DataFrame:
    """Key fields plus the call's own visit id, the exam setting and the mean confidence."""
    doc = F.col("_doc")
    cols = key_field_columns(doc)
    conf = confidence_columns(doc)
    return _parsed(calls).select(
        "id_chamada",
        "CD_ATENDIMENTO",
        *[cols[c].alias(c) for c in ("birads", "acr", "lateralidade", "comparacao_disponivel", "num_achados")],
        jsonv.as_scalar_text(at(doc, *SETTING_PATH)).alias("setting"),
        conf["confianca_media"].alias("confianca_media"),
    )


def section_confidence(calls: DataFrame) -> DataFrame:
    """Count, mean and minimum of the numeric section confidences of every parsed reply."""
    conf = confidence_columns(F.col("_doc"))
    return _parsed(calls).select(
        "id_chamada", *[conf[c].alias(c) for c in ("n_confiancas", "confianca_media", "confianca_minima")]
    )


def band(value: Column) -> Column:
    """The confidence band label of a confidence value."""
    expr = None
    for low, label in CONFIDENCE_BANDS:
        expr = F.when(value >= low, F.lit(label)) if expr is None else expr.when(value >= low, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_BAND))


def confidence_band(calls: DataFrame, spec: Spec | None = None) -> DataFrame:
    """One row per section with a numeric confidence, labelled with its band."""
    spec = spec or mammography()
    doc = F.col("_doc")
    pairs = F.array(
        *[
            F.struct(F.lit(s).alias("secao"), jsonv.as_double(at(doc, s, "confianca")).alias("confianca"))
            for s in spec.sections
        ]
    )
    rows = _parsed(calls).select(
        "id_chamada", F.inline(F.filter(pairs, lambda p: p["confianca"].isNotNull()))
    )
    return rows.select("id_chamada", "secao", "confianca", band(F.col("confianca")).alias("faixa"))


def _note_structs(notes: Column, section: str, finding_index: Column | None) -> Column:
    idx = finding_index if finding_index is not None else F.lit(None).cast("int")
    return F.transform(
        jsonv.as_array(notes),
        lambda e, i: F.struct(
            F.lit(section).alias("secao"),
            idx.cast("int").alias("indice_achado"),
            i.cast("int").alias("posicao"),
            jsonv.as_string(e).alias("nota"),
        ),
    )


def model_notes(calls: DataFrame, spec: Spec | None = None) -> DataFrame:
    """One row per string note of the sections' and findings' ``anotacoes_llm`` arrays."""
    spec = spec or mammography()
    doc = F.col("_doc")
    parts = [F.coalesce(_note_structs(at(doc, s, "anotacoes_llm"), s, None), F.array()) for s in spec.sections]
    findings = F.flatten(
        F.transform(
            jsonv.as_array(at(doc, FINDINGS_KEY)),
            lambda f, i: F.coalesce(_note_structs(at(f, "anotacoes_llm"), FINDINGS_KEY, i), F.array()),
        )
    )
    parts.append(F.coalesce(findings, F.array()))
    notes = F.filter(F.concat(*parts), lambda n: n["nota"].isNotNull())
    return _parsed(calls).select("id_chamada", F.inline(notes))


# Columns of one exploded finding: output name, path inside the finding, reader.
FINDING_COLUMNS = (
    ("id_achado", ("id_achado",), jsonv.as_string),
    ("tipo_achado", ("tipo_achado",), jsonv.as_string),
    ("lateralidade", ("localizacao", "lateralidade"), jsonv.as_string),
    ("quadrante", ("localizacao", "quadrante"), jsonv.as_string),
    ("profundidade", ("localizacao", "profundidade"), jsonv.as_string),
    ("distancia_mamilo_mm", ("localizacao", "distancia_mamilo_mm"), jsonv.as_double),
    ("posicao_horaria", ("localizacao", "coordenadas_polares_mamilo", "posicao_horaria"), jsonv.as_int),
    ("maior_diametro_mm", ("tamanho", "maior_diametro_mm"), jsonv.as_double),
    ("evolucao", ("tamanho", "comparacao_exame_anterior", "evolucao"), jsonv.as_string),
    ("massa_forma", ("massa", "forma"), jsonv.as_string),
    ("massa_margens", ("massa", "margens"), jsonv.as_string),
    ("calc_morfologia", ("calcificacoes", "morfologia_descricao"), jsonv.as_string),
    ("calc_distribuicao", ("calcificacoes", "padrao_distribuicao"), jsonv.as_string),
    ("alteracoes_associadas", ("alteracoes_associadas",), jsonv.as_string_array),
)


def findings_explode(calls: DataFrame) -> DataFrame:
    """One typed row per element of ``descricao_achados`` of every parsed reply."""
    rows = _parsed(calls).select(
        "id_chamada", F.posexplode(jsonv.as_array(at(F.col("_doc"), FINDINGS_KEY))).alias("posicao", "_f")
    )
    f = F.col("_f")
    return rows.select(
        "id_chamada",
        F.col("posicao").cast("int").alias("posicao"),
        *[reader(at(f, *path)).alias(name) for name, path, reader in FINDING_COLUMNS],
    )


def typed_report(calls: DataFrame, spec: Spec | None = None) -> DataFrame:
    """Every parsed reply as one typed nested record of the template, stamped with the call's id.

    Spark's JSON reader projects the document onto the template schema in one pass: unknown
    keys are dropped, and a value whose JSON type cannot be read as its leaf type (a string
    in a number or boolean leaf, a fraction in an int leaf) becomes null on its own, while
    the rest of the record is kept. Numbers in string leaves are read as their text.
    """
    spec = spec or mammography()
    typed = F.from_json(F.col("laudo_estruturado"), spec.spark_type())
    return _parsed(calls).select(
        "id_chamada",
        "CD_ATENDIMENTO",
        "CD_ORDEM",
        "modelo",
        typed.withField("cd_atendimento", F.col("CD_ATENDIMENTO")).alias("laudo"),
    )


def stamped_json(doc: Column, visit_id: Column) -> Column:
    """The document's JSON text with ``cd_atendimento`` set to ``visit_id`` (added when missing)."""
    others = F.map_filter(jsonv.as_object(doc), lambda k, v: k != F.lit("cd_atendimento"))
    stamp = F.create_map(F.lit("cd_atendimento"), visit_id.cast("variant"))
    return F.to_json(F.map_concat(stamp, others))
