from pyspark.sql import functions as F

from laudex.operators import normalize
from laudex.sources.csv_text import csv_scan

HEADER = "CD_ORDEM,CD_ATENDIMENTO,DS_LAUDO_MEDICO,NM_PROCEDIMENTO,CD_OCORRENCIA,CD_PROCEDIMENTO,DT_PROCEDIMENTO_REALIZADO"


def test_csv_scan_exact(spark):
    # Made-up export files.
    text_a = "\ufeff" + HEADER + "\r\n" + '9,007,"linha 1\r\nlinha ""2"", com vírgula",,"",x,\r\n\r\n9,007,"linha 1\r\nlinha ""2"", com vírgula",,"",x,\r\n'
    text_b = HEADER + "\n" + '1, 008 ,"  borda  ",N,1,2,00/00/0000\n'
    files = spark.createDataFrame([("a.csv", None, text_a), ("b.csv", None, text_b)], "nome_arquivo string, exportado_em timestamp, conteudo string")
    rows = sorted(csv_scan(files).collect(), key=lambda r: (r.nome_arquivo, r.linha))
    assert [(r.nome_arquivo, r.linha) for r in rows] == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]
    a = rows[0]
    assert a.CD_ATENDIMENTO == "007" and a.CD_ORDEM == "9"
    assert a.DS_LAUDO_MEDICO == 'linha 1\r\nlinha "2", com vírgula'
    assert a.NM_PROCEDIMENTO is None and a.CD_OCORRENCIA == "" and a.DT_PROCEDIMENTO_REALIZADO is None
    b = rows[2]
    assert b.CD_ATENDIMENTO == " 008 " and b.DS_LAUDO_MEDICO == "  borda  "


def test_files_of_one_split_are_parsed_by_many_tasks(spark):
    files = spark.createDataFrame([(f"{i}.csv", f"CD_ATENDIMENTO\n{i}\n") for i in range(40)], "nome_arquivo string, conteudo string")
    tasks = csv_scan(files.coalesce(1)).groupBy(F.spark_partition_id()).agg(F.collect_list("CD_ATENDIMENTO")).collect()
    assert len(tasks) > 2 and sorted(int(i) for t in tasks for i in t[1]) == list(range(40))
