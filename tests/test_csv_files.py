"""CSV files cut into blocks anywhere, against Python's reader. All reports are made up for the test."""

import csv
import random

import pyarrow as pa
import pytest

from laudex.sources.csv_files import _pieces, load_csv, read_records
from laudex.sources.tables import REPORT_COLUMNS


@pytest.mark.parametrize("block", ["31", "200", "100000"])
def test_any_cut_gives_the_records_of_a_single_pass(spark, tmp_path, block):
    draw, pieces = random.Random(4), ["a", ",", '"', "\n", "\r\n", "é", " ", "x" * 30, "\n\n"]
    rows = [["".join(draw.choices(pieces, k=draw.randrange(6))) for _ in range(3)] for _ in range(150)]
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8") as file:
        file.write("\ufeff")
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\r\n").writerows([["DS_LAUDO_MEDICO", "X", "CD_ATENDIMENTO"], *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        loaded = load_csv(spark, str(tmp_path))
        found = [[r.DS_LAUDO_MEDICO, r.X, r.CD_ATENDIMENTO] for r in loaded.rows.collect()]
        assert sorted(found) == sorted(rows)
        assert loaded.damaged.count() == loaded.refused.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_columns_by_name_and_damaged_records_aside(spark, tmp_path):
    files = {
        "a": 'DS_LAUDO_MEDICO,CD_ATENDIMENTO,UNIDADE\n5" na mama\nLaudo um,007,\n"dois, ""2""\n\n",008,""\nfoo,5" x,1\n\n',
        "b": "CD_ATENDIMENTO,DS_LAUDO_MEDICO,CD_ORDEM\r\n1,t,3\r\n1,t,3\r\n9,t\r\n",
        "c": "CD_ATENDIMENTO,OUTRA\n1,2\n",
        "d": "",
        "e": "CD_ATENDIMENTO,DS_LAUDO_MEDICO",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text, newline="")
    loaded = load_csv(spark, str(tmp_path))
    assert loaded.rows.columns == ["arquivo", *REPORT_COLUMNS, "UNIDADE"]
    found = [(r.arquivo[-5], r.CD_ATENDIMENTO, r.DS_LAUDO_MEDICO, r.CD_ORDEM, r.UNIDADE) for r in loaded.rows.collect()]
    assert sorted(found) == [("a", "007", "Laudo um", None, None), ("a", "008", 'dois, "2"\n\n', None, ""), ("b", "1", "t", "3", None), ("b", "1", "t", "3", None)]
    assert sorted((r.arquivo[-5], r.registro) for r in loaded.damaged.collect()) == [("a", '5" na mama'), ("a", 'foo,5" x,1'), ("b", "9,t")]
    assert [(r.arquivo[-5], r.falta) for r in loaded.refused.collect()] == [("c", ["DS_LAUDO_MEDICO"])]
    assert read_records(spark, str(tmp_path / "d.csv")).count() == 0


def test_records_are_put_together_where_they_are_read():
    # One task sees each block once, in batches; only lines before its first sure record are left to be gathered.
    lines = ["fim do texto", 'outra linha","1"', *['"laudo', "", 'de mama","2"'] * 1000, '"cortado']
    batches = [pa.RecordBatch.from_pydict({"file": ["a"] * len(part), "block": [64] * len(part), "value": part}) for part in (lines[:500], lines[500:])]
    pieces = [row for batch in _pieces(iter(batches)) for row in batch.to_pylist()]
    assert [p["value"] for p in pieces if p["whole"]] == ['"laudo\n\nde mama","2"'] * 1000
    assert [p["value"] for p in pieces if not p["whole"]] == ["fim do texto", 'outra linha","1"', '"cortado']
