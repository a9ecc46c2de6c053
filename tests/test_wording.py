"""Lesions, sides, sizes and denials in free wording. All report texts are made up for the test."""

import pytest

from laudex.operators import normalize


FINDINGS = {
    "Observa-se nódulo irregular de 12 mm.": [("massa", None, 12.0)],
    "Presença de calcificações amorfas": [("calcificacoes", None, None)],
    "Nódulo oval de 5 mm na mama direita e calcificações amorfas de 8 mm na mama esquerda.": [("massa", "direita", 5.0), ("calcificacoes", "esquerda", 8.0)],
    "Mama direita: nódulo de 6 mm e assimetria focal.": [("massa", "direita", 6.0), ("assimetrias", "direita", None)],
    "Nódulo e distorção arquitetural na mama esquerda.": [("massa", "esquerda", None), ("distorcoes_arquiteturais", "esquerda", None)],
    "Nódulos de 5 mm na mama direita e de 1,2 cm na mama esquerda.": [("massa", "direita", 5.0), ("massa", "esquerda", 12.0)],
    "Dois nódulos isodensos na mama direita.": [("massa", "direita", None)] * 2,
    "Espessamento cutâneo bilateral.": [("alteracoes_associadas", "direita", None), ("alteracoes_associadas", "esquerda", None)],
    "Ausência de nódulos, calcificações suspeitas ou distorções.": [],
    "Não há nódulos, mas observa-se assimetria global na mama direita.": [("assimetrias", "direita", None)],
    "Distorção arquitetural na mama direita, sem massa associada.": [("distorcoes_arquiteturais", "direita", None)],
    "Mamas densas, o que pode obscurecer pequenas massas (ACR C).\nLinfonodos axilares de aspecto habitual.": [],
    "NOTA-SE NÓDULO ESPICULADO DE 9 MM NA MAMA ESQUERDA.": [("massa", "esquerda", 9.0)],
    "Nódulo oval na mama direita.": [("massa", "direita", None)],
}


def test_recall_against_the_logged_replies(spark, data_dir):
    """Nearly every kind of lesion and side that the model found in a report is found by the rules too."""
    from pyspark.sql import functions as F

    from laudex.operators.fields import findings_explode
    from laudex.sources.tables import read_calls, read_reports

    base = f"{data_dir}/sf0.01"
    calls = read_calls(spark, base).where("modelo = 'llm-grande-70b' and CD_ORDEM is not null")
    told = findings_explode(calls).join(calls.select("id_chamada", "CD_ATENDIMENTO", "CD_ORDEM"), "id_chamada")
    key = ["CD_ATENDIMENTO", "CD_ORDEM", "tipo_achado", "lateralidade"]
    told = told.join(read_reports(spark, base).select(*key[:2]).distinct(), key[:2]).where("tipo_achado is not null and lateralidade is not null")
    told, found = told.select(*key).distinct(), normalize.split_findings(read_reports(spark, base)).select(*key).distinct()
    hits, total = told.join(found.withColumn("hit", F.lit(1)), key, "left").agg(F.count("hit"), F.count("*")).first()
    assert total > 500 and hits / total > 0.95


def test_dates_of_prior_exams(spark):
    dates = {
        "Comparado com exame anterior de 22/03/2022.": "2022-03-22",
        "Comparado com exame anterior de outubro de 2023.": "2023-10",
        "Comparação com mamografia de 03/2021.": "2021-03",
        "Comparado com o exame prévio, realizado há 6 meses.": "2023-11",
        "Comparado com exame anterior de há dois anos.": "2022-05",
        "Comparado com exame anterior.": None,
        "Sem exames anteriores disponíveis para comparação, exame de 22/03/2022.": None,
    }
    rows = spark.createDataFrame([(str(i), "1", t, "15/05/2024 10:30") for i, t in enumerate(dates)], "CD_ATENDIMENTO string, CD_ORDEM string, DS_LAUDO_MEDICO string, DT_PROCEDIMENTO_REALIZADO string")
    found = {int(r.CD_ATENDIMENTO): r.exame_data for r in normalize.map_prior_comparison(rows).collect()}
    assert dict(zip(dates, (found[i] for i in range(len(dates))))) == dates
    undated = normalize.map_prior_comparison(rows.drop("DT_PROCEDIMENTO_REALIZADO")).where("exame_data is not null").count()
    assert undated == 3
