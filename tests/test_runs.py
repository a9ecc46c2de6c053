from laudex.plans import reports, structure
from laudex.sources.tables import read_calls, read_reports, read_runs


def test_resume_after_stop(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    rep, calls, runs = read_reports(spark, base), read_calls(spark, base), read_runs(spark, base)
    out = f"{scratch}/lotes"
    partial = reports.resume_batched_run(spark, rep, calls, runs, out, n=4, max_lots=2)
    assert partial.select("lote").distinct().count() == 2
    full = reports.resume_batched_run(spark, rep, calls, runs, out, n=4)
    again = reports.resume_batched_run(spark, rep, calls, runs, out, n=4)
    expected = structure.structure_reports(rep, calls, runs)
    cols = list(structure.RESULT_COLUMNS)
    assert sorted(map(tuple, full.select(*cols).collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert again.count() == full.count() == rep.count()


def test_reprocess_keeps_rows(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rep, calls, runs = read_reports(spark, base), read_calls(spark, base), read_runs(spark, base)
    first = structure.structure_reports(rep, calls, runs, max_attempt=1)
    merged = reports.reprocess_failed(first, calls, runs)
    assert merged.count() == rep.count()
    before = first.filter("processamento_sucesso").count()
    after = merged.filter("processamento_sucesso").count()
    assert after >= before
    untouched = first.filter("processamento_sucesso")
    cols = list(structure.RESULT_COLUMNS)
    assert untouched.select(*cols).exceptAll(merged.select(*cols)).count() == 0
