"""Structuring without a model, the two-model cascade, rescued replies and the second reader.

All report texts and replies are made up for the tests.
"""

import json
import random

import pytest

from laudex.functions.jsonv import is_blank
from laudex.operators import fields, normalize, validate
from laudex.operators.rescue import readable_members, rescue_replies
from laudex.plans import cascade, second_reader
from laudex.plans.offline import structure_offline
from laudex.sources.sinks import materialize_once

BIG, FAST = "llm-grande-70b", "llm-rapido-8b"
REPORT = (
    "INDICAÇÃO: Rastreamento. Nega dor,\nnódulo ou secreção.\nTécnica: Mamografia 3D bilateral. Dose glandular média: 1,8 mGy.\n"
    "Achados:\nPadrão denso.\nNódulo oval na mama direita e calcificações amorfas na mama esquerda.\nIMPRESSÃO:\nBI-RADS 4"
)


@pytest.fixture(scope="module")
def outside(spark, tmp_path_factory):
    texts = [REPORT, " \n", None, "Mamas.", REPORT.upper()]
    rows = [(i, f"0{i}", None if i == 4 else "1", t, "x") for i, t in enumerate(texts, 1)]
    table = spark.createDataFrame(rows, "id_laudo long, CD_ATENDIMENTO string, CD_ORDEM string, DS_LAUDO_MEDICO string, tipo string")
    return table, materialize_once(structure_offline(table), str(tmp_path_factory.mktemp("offline") / "t"))


def test_report_without_a_model(outside):
    rows = {r["id_laudo"]: r for r in outside[1].collect()}
    first, upper = rows[1], rows[5]
    for r in (first, upper):
        assert (r["birads"], r["acr"], r["lateralidade"], r["num_achados"]) == ("4", "D", "bilateral", 2)
        assert r["setting"].endswith("mulher_assintomatica") and r["processamento_sucesso"] and r["tipo"] == "x"
    doc = json.loads(first["laudo_estruturado"])
    assert doc["cd_atendimento"] == "01" and doc["dados_pessoais"]["anotacoes_llm"] == []
    assert doc["tecnica"]["tipo_mamografia"] == "tomossintese" and doc["tecnica"]["dose_radiacao_mGy"] == 1.8
    assert doc["anamnese_contexto_clinico"]["questao_diagnostica"] == ["paciente_assintomatica"]
    assert [(f["id_achado"], f["tipo_achado"], f["localizacao"]["lateralidade"]) for f in doc["descricao_achados"]] == [
        ("achado_1", "massa", "direita"), ("achado_2", "calcificacoes", "esquerda")]
    assert doc["conclusoes_texto_livre"] == {"texto": "BI-RADS 4", "anotacoes_llm": [], "confianca": None}
    for blank in (rows[2], rows[3]):
        assert blank["erro_processamento"] == "Laudo vazio" and not blank["processamento_sucesso"]
        assert [blank[c] for c in ("birads", "acr", "lateralidade", "setting", "num_achados", "laudo_estruturado")] == [None] * 6
    assert rows[4]["processamento_sucesso"] and rows[4]["num_achados"] == 0 and rows[4]["birads"] is None


@pytest.mark.parametrize("reply, members", [
    ('Veja: {"a": 4.50, "b": {"c": [1, NaN,], }, "d": "x', {"a": "4.50", "b": '{"c":[1,null]}'}),
    ('{"a": 1, "b": 2', {"a": "1"}),
    ('{"a": 1, "b": {"x": 1, "x": -Infinity}, "a": "2,}"} depois }', {"a": '"2,}"', "b": '{"x":null}'}),
    ('{"a": 1,}', {"a": "1"}),
    ('{"a": 01, "b": 2}', {}),
    ('{"a": 1 "b": 2}', {}),
    ("{'a': 1}", {}),
    ('{"a": "linha\nnova", "b": 1}', {}),
    ('{"a": true, b: 1}', {"a": "true"}),
    ("{", {}), ("{}", {}), ("nada", {}), ("", {}),
    ('{"a": 1, "b": ' + "[" * 100_000, {"a": "1"}),
    ('{"a": "\\ud83d", "é": "ç"}', {"a": '"\\ud83d"', "é": '"ç"'}),
])
def test_readable_members(reply, members):
    assert readable_members(reply) == members


def _read_results(spark, n, flip=()):
    rng, rows = random.Random(5), []
    for i in range(n):
        bad = i % 4 == 0
        text = rng.choice(["Nódulo irregular espiculado", "Calcificações amorfas agrupadas"] if bad else ["Mamas sem nódulos", "Nódulo oval circunscrito"])
        birads = "4" if bad != (i in flip) else "2"
        body = None if i == 1 else f"ANÁLISE:\n{text} {rng.randint(3, 30)} mm.\nIMPRESSÃO:\nBI-RADS {birads}"
        rows.append((f"{i:04}", "1", body or "Sem seções", birads, i != 2))
    return spark.createDataFrame(rows, "CD_ATENDIMENTO string, CD_ORDEM string, DS_LAUDO_MEDICO string, birads string, processamento_sucesso boolean")


def test_second_reader_finds_categories_that_do_not_fit(spark, scratch):
    flipped = (8, 101, 202)
    exams = materialize_once(second_reader.exams_to_judge(_read_results(spark, 400, flipped)), f"{scratch}/exams")
    judged = second_reader.category_outliers(exams)
    rows = {r[0]: r for r in judged.collect()}
    assert len(rows) == 399 and rows["0001"]["prob_suspeito"] is None and rows["0001"]["divergencia"] is None
    ranked = sorted((r for r in rows.values() if r["divergencia"] is not None), key=lambda r: -r["divergencia"])
    assert {int(r[0]) for r in ranked[:3]} == set(flipped)
    assert {r[0]: r for r in second_reader.category_outliers(exams.repartition(7)).collect()} == rows
    assert second_reader.reader_quality(judged).first()["acerto_pares"] > 0.95
    assert second_reader.category_outliers(exams.limit(0)).count() == 0


def test_the_passage_holds_no_category(spark):
    df = spark.createDataFrame([("ANÁLISE: Nódulo. BI-RADS 4A.\nFim\nIMPRESSÃO:\nBI-RADS 4",), ("ANÁLISE:\nIMPRESSÃO: x",), ("IMPRESSÃO: x",)], "t string")
    found = [r[0] for r in df.select(second_reader.findings_passage(df["t"])).collect()]
    assert found[0].split() == ["Nódulo.", ".", "Fim"] and found[1:] == ["", None]
