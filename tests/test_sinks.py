"""Replacing tables: readers see the old one until the new one is complete."""

import pytest

from laudex.sources.sinks import has_table, table_overwrite, table_scan


@pytest.mark.parametrize("named", [True, False])
def test_a_failed_overwrite_leaves_the_old_table(spark, tmp_path, named):
    target = "replaced" if named else f"{tmp_path}/table"
    place = {"location": f"{tmp_path}/files"} if named else {}
    for numbers in ([1, 2], [3]):
        table_overwrite(spark.createDataFrame([(n,) for n in numbers], "a int"), target, **place)
        assert sorted(r.a for r in table_scan(spark, target).collect()) == numbers
    reader = table_scan(spark, target)
    with pytest.raises(Exception, match="disk full"):
        table_overwrite(spark.range(9).selectExpr("if(id = 8, raise_error('disk full'), 1) as a"), target, **place)
    assert [r.a for r in table_scan(spark, target).collect()] == [3]
    table_overwrite(spark.createDataFrame([("x", 1.5)], "b string, c double"), target, **place)
    assert [tuple(r) for r in table_scan(spark, target).collect()] == [("x", 1.5)]
    assert [r.a for r in reader.collect()] == [3]
    table_overwrite(spark.createDataFrame([], "a int"), target, **place)
    assert table_scan(spark, target).count() == 0


def _rows_read(df):
    """How many rows the scan of an executed query handed on."""
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_a_lookup_reads_few_row_groups(spark, tmp_path):
    table = spark.range(40_000, numPartitions=16).selectExpr("sha1(string(id)) as visit", "id")
    path = f"{tmp_path}/table"
    assert not has_table(spark, path)
    visit = table.where("id = 12345").first()["visit"]
    read = {}
    for lookup in ((), ("visit",)):
        table_overwrite(table, path, lookup=lookup)
        found = table_scan(spark, path).where(f"visit = '{visit}'")
        assert [r.id for r in found.collect()] == [12345]
        read[lookup] = _rows_read(found)
    assert has_table(spark, path) and read[()] > 30_000 and read["visit",] <= 5_000
