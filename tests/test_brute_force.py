"""The results table against a plain pandas and Python-json computation over the same tables."""

import json

import pandas as pd

from laudex.plans import structure
from laudex.sources.tables import read_calls, read_reports, read_runs

SECTIONS = ("dados_pessoais", "setting", "comparacao_exames_previos", "anamnese_contexto_clinico", "tecnica",
            "padrao_parenquimatoso", "categorias_diagnosticas_conclusao_laudo", "conclusoes_texto_livre")


def _strict(span):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise ValueError
        return dict(items)

    def const(_):
        raise ValueError

    try:
        return json.loads(span, object_pairs_hook=pairs, parse_constant=const), True
    except ValueError:
        return None, False


def _blank(t):
    return t is None or all(c.isspace() for c in t)


def _expected(laudos: pd.DataFrame, calls: pd.DataFrame):
    calls = calls[(calls.modelo == structure.DEFAULT_MODEL) & calls.CD_ORDEM.notna()]
    calls = calls.sort_values(["tentativa", "chamado_em", "id_chamada"], ascending=False)
    best = calls.drop_duplicates(["CD_ATENDIMENTO", "CD_ORDEM"]).set_index(["CD_ATENDIMENTO", "CD_ORDEM"])
    out = []
    for row in laudos.itertuples():
        text = row.DS_LAUDO_MEDICO
        if _blank(text):
            out.append(("blank", None, None, None))
            continue
        key = (row.CD_ATENDIMENTO, row.CD_ORDEM)
        if row.CD_ORDEM is None or key not in best.index:
            out.append(("call", None, None, None))
            continue
        c = best.loc[key]
        reply = c.resposta
        if reply is None or c.erro_chamada is not None:
            out.append(("call", None, None, None))
            continue
        first, last = reply.find("{"), reply.rfind("}")
        if first < 0 or last <= first:
            out.append(("no_json", None, None, None))
            continue
        doc, ok = _strict(reply[first:last + 1])
        if not ok:
            out.append(("bad_json", None, None, None))
            continue
        cat = (doc.get("categorias_diagnosticas_conclusao_laudo") or {})
        birads = cat.get("categoria_birads") if isinstance(cat, dict) else None
        birads = birads if isinstance(birads, str) else (json.dumps(birads) if isinstance(birads, (bool, int, float)) and birads is not None else None)
        findings = doc.get("descricao_achados")
        n = len(findings) if isinstance(findings, list) else 0
        confs = []
        for s in SECTIONS:
            sec = doc.get(s)
            v = sec.get("confianca") if isinstance(sec, dict) else None
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                confs.append(float(v))
        mean = sum(confs) / len(confs) if confs else 0.0
        out.append((None, birads, n, mean))
    return out


def test_results_match_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    laudos = read_reports(spark, base).toPandas()
    calls = read_calls(spark, base).toPandas()
    laudos = laudos.astype(object).where(laudos.notna(), None)
    calls = calls.astype(object).where(calls.notna(), None)
    expected = sorted(
        ((r.CD_ATENDIMENTO, r.CD_ORDEM, r.DS_LAUDO_MEDICO) + e for r, e in zip(laudos.itertuples(), _expected(laudos, calls))),
        key=repr,
    )
    res = structure.structure_reports(read_reports(spark, base), read_calls(spark, base), read_runs(spark, base))
    got = sorted(
        ((r.CD_ATENDIMENTO, r.CD_ORDEM, r.DS_LAUDO_MEDICO, r.error_kind, r.birads, r.num_achados, r.confianca_media)
         for r in res.collect()),
        key=repr,
    )
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:6] == e[:6], (g[:6], e[:6])
        if e[6] is not None:
            assert abs(g[6] - e[6]) < 1e-9
