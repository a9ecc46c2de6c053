"""Cases that once gave wrong results: odd replies, wide exports, ties in rounding, wrapped text.

All texts and replies are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from laudex.functions import jsonv
from laudex.operators import normalize
from laudex.plans import analytics, reports
from laudex.sources.csv_text import csv_problems, csv_scan
from laudex.sources.tables import REPORT_COLUMNS


@pytest.mark.parametrize(
    "span, valid",
    [('{"a":1}', True), ('{"a":[1]}', True), ('{"a":1}] x {"b":2}', False), ('{"a":1}] e [{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1},"fim do documento"] }', False), ('{"a":1} x {"b":2}', False)],
)
def test_text_after_the_value_is_not_json(spark, span, valid):
    row = spark.createDataFrame([(span,)], "s string").select(jsonv.strict_doc(jsonv.wrapped_parse(F.col("s")), F.col("s")).isNotNull())
    assert row.first()[0] is valid


def test_number_with_a_fraction_is_not_a_category(spark):
    rows = spark.createDataFrame([("4",), ("4.0",), ('"4"',), ("4.5",)], "s string").select(jsonv.as_scalar_text(F.parse_json("s")))
    assert [r[0] for r in rows.collect()] == ["4", "4.0", "4", "4.5"]


def test_percent_rounds_once(spark):
    rows = spark.createDataFrame([(1234499996, 10**10), (1, 8), (0, 5), (1, 0), (12345, 100000)], "a long, b long")
    assert [r[0] for r in rows.select(analytics.percent(F.col("a"), F.col("b"))).collect()] == [12.34, 12.5, 0.0, None, 12.35]


def test_numbering_with_a_column_outside_the_order(spark):
    rows = spark.range(0, 300_000, 1, 8).select((F.col("id") % 1000).alias("a"), F.rand().alias("other"), F.col("id").alias("b"))
    numbered = analytics.global_row_number(rows, [F.col("a"), F.col("b")], "n")
    assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 300_000, 300_000)


def test_export_with_many_columns(spark):
    header = [f"x{i}" for i in range(40)] + list(REPORT_COLUMNS)[::-1]
    values = [""] * 40 + ["d", "c", "", '""', ' "name, of ""it""" '.strip(), '"two\nlines"', "007"]
    text = "\ufeff" + ",".join(header) + "\r\n" + ",".join(values) + "\r\n\r\n"
    row = csv_scan(spark.createDataFrame([("f", text)], "nome_arquivo string, conteudo string")).first()
    expected = dict(zip(header, ["" if v == '""' else v.strip('"').replace('""', '"') or None for v in values]))
    expected[header[44]] = 'name, of "it"'
    assert {c: row[c] for c in REPORT_COLUMNS} == {c: expected[c] for c in REPORT_COLUMNS}


def test_unsound_exports_are_reported(spark):
    files = [("a", "CD_ATENDIMENTO,DS_LAUDO_MEDICO\n1,ok\n2,a \"stray\" mark\n3\n"), ("b", "CD_ORDEM,DS_LAUDO_MEDICO\n1,x\n")]
    found = csv_problems(spark.createDataFrame(files, "nome_arquivo string, conteudo string")).collect()
    assert sorted(r[:2] for r in found) == [("a", 2), ("a", 3), ("b", 0)]


def _reports(spark, *texts):
    return spark.createDataFrame([(str(i), "1", t) for i, t in enumerate(texts)], "CD_ATENDIMENTO string, CD_ORDEM string, DS_LAUDO_MEDICO string")


def test_free_text_rules(spark):
    text = "INDICAÇÃO:\nPaciente assintomática, rotina.\nANÁLISE:\n{}\nIMPRESSÃO:\nBI-RADS 4"
    one = lambda rule, line: rule(_reports(spark, text.format(line))).first()
    assert "sintomatica" not in one(normalize.map_setting, "x").tipo.split("_")
    calc = one(normalize.map_descriptors, "Calcificações heterogeneamente grosseiras na mama direita.")
    assert (calc.calc_morfologia, calc.calc_morfologia_tipo) == ("heterogeneamente_grosseiras", "morfologia_suspeita")
    assert one(normalize.map_size, "Nódulo oval medindo 12 x 25 mm na mama direita.").maior_diametro_mm == 25
    assert one(normalize.map_size, "Nódulo oval medindo 0,8 x 1,2 cm na mama direita.").maior_diametro_mm == 12
    assert one(normalize.split_findings, "Nódulo oval medindo\n12 mm localizado na\nmama esquerda.").lateralidade == "esquerda"


def test_history_is_null_when_silent(spark):
    rows = normalize.map_history(_reports(spark, "Nega reposição hormonal. BRCA1 negativo.", "Em reposição hormonal. BRCA2 mutado.", "Nada consta.")).orderBy("CD_ATENDIMENTO").collect()
    assert [r.terapia_reposicao_hormonal for r in rows] == [False, True, None]
    assert [r.mutacoes for r in rows] == [[], ["BRCA2"], []]


def test_stopped_load_does_not_repeat_rows(spark, data_dir, scratch, monkeypatch):
    """The second load starts without the list of loaded files, as after a stop before its write."""
    from laudex.sources.tables import read_calls, read_exports, read_runs

    base = f"{data_dir}/sf0.001"
    inputs = read_exports(spark, base), read_calls(spark, base), read_runs(spark, base)
    first = reports.append_exports(spark, *inputs, f"{scratch}/t")[0].count()
    plain = reports.read_if_present
    monkeypatch.setattr(reports, "read_if_present", lambda s, path: None if path.endswith("_arquivos") else plain(s, path))
    assert reports.append_exports(spark, *inputs, f"{scratch}/t")[0].count() == first > 0
