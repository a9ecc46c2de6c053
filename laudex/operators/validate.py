"""Validation of parsed documents against the template.

One Arrow UDF walks each document once against a compiled form of the template
and returns its violations as a JSON array, which Spark parses back into
``array<struct<caminho, regra, valor, severidade>>``. Counting and exploding the violations
happen in Spark. Walking in Python keeps the plan small: built as column expressions, the
~100 template leaves, their parent checks and the per-finding rules make a plan of tens of
thousands of expression nodes that takes far longer to optimise than to run.

Rules (severity ``erro`` unless noted):

* shape: ``chave_desconhecida`` for keys the template lacks at that place; ``ausente`` for a
  template object or array that is missing or JSON null (missing scalars are left to types);
* types: ``tipo`` for a leaf holding the wrong JSON type; ``nulo`` (``aviso``) for a
  non-nullable leaf that is null or missing;
* enums: ``enum`` for a string outside the allowed values, also per element of enum arrays;
* ranges: ``faixa`` for a number outside the leaf's inclusive range;
* consistency: ``outro_sem_texto``, ``id_achado_repetido``, ``descritor_incoerente``,
  ``morfologia_incoerente``, ``seguimento_incoerente``, ``birads1_com_achados``.

Nothing below a missing, null or non-object value is checked. ``caminho`` is a JSON path from
``$`` with array positions as ``[i]``; ``valor`` is the offending value as compact JSON, null
when the value is absent.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.operators.envelope import with_envelope
from laudex.spec import FINDINGS_KEY, Leaf, Spec, mammography, parse_notation

FAMILIES = ("shape", "types", "enums", "ranges", "consistency")
ERROR = "erro"
WARNING = "aviso"
VIOLATION_TYPE = "array<struct<caminho:string,regra:string,valor:string,severidade:string>>"


def _compile(node: dict) -> dict:
    """Template object -> {key: ("obj", sub) | ("objs", sub) | ("leaf", Leaf)}."""
    out = {}
    for key, note in node.items():
        if isinstance(note, dict):
            out[key] = ("obj", _compile(note))
        elif isinstance(note, list) and note and isinstance(note[0], dict):
            out[key] = ("objs", _compile(note[0]))
        else:
            out[key] = ("leaf", parse_notation((key,), note))
    return out


def _compact(value) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _is_whole(v) -> bool:
    if isinstance(v, bool):
        return False
    return isinstance(v, int) or (isinstance(v, float) and v.is_integer())


def _type_ok(leaf: Leaf, v) -> bool:
    kind = leaf.kind
    if kind == "boolean":
        return isinstance(v, bool)
    if kind == "float":
        return _is_number(v)
    if kind == "int":
        return _is_whole(v)
    if kind in ("string", "enum"):
        return isinstance(v, str)
    return isinstance(v, list) and all(isinstance(e, str) for e in v)


def _blank(v) -> bool:
    return v is None or (isinstance(v, str) and not v.strip())


class Checker:
    """Walks one document against the compiled template, collecting violation tuples."""

    def __init__(self, spec: Spec, families: tuple[str, ...] = FAMILIES):
        self.spec = spec
        self.tree = _compile(spec.template)
        self.families = frozenset(families)
        morph = spec.finding_leaf("calcificacoes", "morfologia_descricao").values
        # The first nine morphologies are typically benign, the last five suspicious.
        self.benign, self.suspicious = frozenset(morph[:9]), frozenset(morph[9:])

    def check(self, doc) -> list[tuple]:
        out: list[tuple] = []
        if isinstance(doc, dict):
            self._object(self.tree, doc, "$", out)
            if "consistency" in self.families:
                self._consistency(doc, out)
        return out

    def _object(self, tree: dict, obj: dict, path: str, out: list) -> None:
        fam = self.families
        if "shape" in fam:
            for key, value in obj.items():
                if key not in tree:
                    out.append((f"{path}.{key}", "chave_desconhecida", _compact(value), ERROR))
        for key, (kind, sub) in tree.items():
            here = f"{path}.{key}"
            value = obj.get(key)
            if kind == "leaf":
                self._leaf(sub, value, key in obj, here, out)
            elif value is None:
                if "shape" in fam:
                    out.append((here, "ausente", None, ERROR))
            elif kind == "obj":
                if isinstance(value, dict):
                    self._object(sub, value, here, out)
            elif isinstance(value, list):
                for i, element in enumerate(value):
                    at = f"{here}[{i}]"
                    if element is None:
                        if "shape" in fam:
                            out.append((at, "ausente", None, ERROR))
                    elif isinstance(element, dict):
                        self._object(sub, element, at, out)

    def _leaf(self, leaf: Leaf, value, has_key: bool, path: str, out: list) -> None:
        fam = self.families
        if value is None:
            if leaf.is_array and "shape" in fam:
                out.append((path, "ausente", None, ERROR))
            if not leaf.nullable and "types" in fam:
                out.append((path, "nulo", "null" if has_key else None, WARNING))
            return
        if "types" in fam and not _type_ok(leaf, value):
            out.append((path, "tipo", _compact(value), ERROR))
        if "enums" in fam:
            if leaf.kind == "enum" and isinstance(value, str) and value not in leaf.values:
                out.append((path, "enum", _compact(value), ERROR))
            elif leaf.kind == "enum_array" and isinstance(value, list):
                for i, element in enumerate(value):
                    if isinstance(element, str) and element not in leaf.values:
                        out.append((f"{path}[{i}]", "enum", _compact(element), ERROR))
        if "ranges" in fam and leaf.low is not None and _is_number(value):
            if value < leaf.low or value > leaf.high:
                out.append((path, "faixa", _compact(value), ERROR))

    def _consistency(self, doc: dict, out: list) -> None:
        def get(*keys):
            v = doc
            for k in keys:
                if not isinstance(v, dict) or k not in v:
                    return None, False
                v = v[k]
            return v, True

        def valor(v, found):
            return _compact(v) if found else None

        for section, kind_key in (("setting", "tipo"), ("tecnica", "tipo_mamografia")):
            kind, _ = get(section, kind_key)
            text, found = get(section, "outro_especificar")
            if kind == "outro" and _blank(text):
                out.append((f"$.{section}.outro_especificar", "outro_sem_texto", valor(text, found), ERROR))
        questions, _ = get("anamnese_contexto_clinico", "questao_diagnostica")
        text, found = get("anamnese_contexto_clinico", "questao_diagnostica_outro")
        if isinstance(questions, list) and "outro" in questions and _blank(text):
            out.append(
                ("$.anamnese_contexto_clinico.questao_diagnostica_outro", "outro_sem_texto", valor(text, found), ERROR)
            )
        birads, _ = get("categorias_diagnosticas_conclusao_laudo", "categoria_birads")
        follow, _ = get("categorias_diagnosticas_conclusao_laudo", "detalhamento", "categoria_1_2_seguimento_meses")
        if follow is not None and birads not in ("1", "2"):
            out.append(
                (
                    "$.categorias_diagnosticas_conclusao_laudo.detalhamento.categoria_1_2_seguimento_meses",
                    "seguimento_incoerente",
                    _compact(follow),
                    ERROR,
                )
            )
        findings, _ = get(FINDINGS_KEY)
        if not isinstance(findings, list):
            return
        if birads == "1" and findings:
            out.append((f"$.{FINDINGS_KEY}", "birads1_com_achados", _compact(findings), ERROR))
        seen: set[str] = set()
        for i, f in enumerate(findings):
            if not isinstance(f, dict):
                continue
            base = f"$.{FINDINGS_KEY}[{i}]"
            fid = f.get("id_achado")
            if fid is not None:
                key = _compact(fid)
                if key in seen:
                    out.append((f"{base}.id_achado", "id_achado_repetido", key, ERROR))
                seen.add(key)
            kind = f.get("tipo_achado")
            for name in self.spec.descriptor_keys:
                d = f.get(name)
                if name != kind and isinstance(d, dict) and any(v is not None for v in d.values()):
                    out.append((f"{base}.{name}", "descritor_incoerente", _compact(d), ERROR))
            calc = f.get("calcificacoes")
            if isinstance(calc, dict):
                mtype, mdesc = calc.get("morfologia_tipo"), calc.get("morfologia_descricao")
                if isinstance(mdesc, str) and (
                    (mtype == "tipicamente_benigna" and mdesc in self.suspicious)
                    or (mtype == "morfologia_suspeita" and mdesc in self.benign)
                ):
                    out.append(
                        (f"{base}.calcificacoes.morfologia_descricao", "morfologia_incoerente", _compact(mdesc), ERROR)
                    )


def check_json(text: str | None, checker: Checker) -> str | None:
    """Violations of one document's JSON text, as a JSON array text; null for a null input."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    rows = checker.check(doc)
    return json.dumps(
        [{"caminho": c, "regra": r, "valor": v, "severidade": s} for c, r, v, s in rows],
        ensure_ascii=False,
    )


def violations(doc_json: Column, spec: Spec | None = None, families: tuple[str, ...] = FAMILIES) -> Column:
    """Violations of a strictly valid JSON document column, as an array of structs."""
    checker = Checker(spec or mammography(), families)

    # One document at a time becomes a Python text; a whole batch of them would take several times its size.
    @F.arrow_udf("string")
    def _walk(texts: pa.Array) -> pa.Array:
        return pa.array((check_json(t.as_py(), checker) for t in texts), pa.string())

    return F.from_json(_walk(doc_json), VIOLATION_TYPE)


def error_count(viol: Column) -> Column:
    return F.size(F.filter(viol, lambda x: x["severidade"] == ERROR)).cast("long")


def warning_count(viol: Column) -> Column:
    return F.size(F.filter(viol, lambda x: x["severidade"] == WARNING)).cast("long")


def has_errors(doc_json: Column, spec: Spec | None = None) -> Column:
    """The validation-error flag of one document; null when the document is null."""
    return F.when(doc_json.isNotNull(), error_count(violations(doc_json, spec)) > 0)


def _parsed(calls: DataFrame) -> DataFrame:
    return with_envelope(calls).filter(F.col("sucesso")).select("id_chamada", "laudo_estruturado")


def validate(calls: DataFrame, families: tuple[str, ...], spec: Spec | None = None) -> DataFrame:
    """One row per violation of the chosen rule families, over every parsed reply."""
    staged = _parsed(calls).select(
        "id_chamada", violations(F.col("laudo_estruturado"), spec, families).alias("_v")
    )
    return staged.select("id_chamada", F.inline("_v"))


def validation_flag(calls: DataFrame, spec: Spec | None = None) -> DataFrame:
    """Error and warning counts and the error flag of every parsed reply."""
    staged = _parsed(calls).select("id_chamada", violations(F.col("laudo_estruturado"), spec).alias("_v"))
    errors = error_count(F.col("_v"))
    return staged.select(
        "id_chamada",
        errors.alias("n_erros"),
        warning_count(F.col("_v")).alias("n_avisos"),
        (errors > 0).alias("tem_erros_validacao"),
    )
