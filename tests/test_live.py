"""Live loads with a stand-in for the model; texts and replies are made up for the test."""

import json
import os
import uuid

import pytest
from laudex.sources import loads

COLUMNS = "DS_LAUDO_MEDICO string, CD_ATENDIMENTO string, UNIDADE string, birads string"


def test_a_failed_write_leaves_the_table(spark, tmp_path):
    rows = spark.createDataFrame([(1, True), (2, False)], "a int, ok boolean")
    loads.save_load(rows, "kept", "um", str(tmp_path), "ok", replace=True)
    broken = rows.selectExpr("a", "ok", "if(a = 2, raise_error('disk full'), 1) as c")
    with pytest.raises(Exception, match="disk full"):
        loads.save_load(broken, "kept", "um", str(tmp_path), "ok", replace=True)
    assert sorted(r.a for r in spark.table("kept").collect()) == [1, 2]
    loads.save_load(rows.limit(0), "kept", "dois", str(tmp_path), "ok", replace=True)
    assert spark.table("kept").count() == 0
