import datetime as dt

import duckdb
from pyspark.sql import functions as F

from laudex.plans import analytics, structure
from laudex.sources.tables import read_calls, read_reports, read_runs

M = "llm-grande-70b"


def test_distributions_match_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    res = structure.structure_reports(read_reports(spark, base), read_calls(spark, base), read_runs(spark, base))
    pdf = res.toPandas()
    ok = pdf[pdf.processamento_sucesso]
    got = {r.birads: (r.quantidade, r.percentual) for r in analytics.birads_distribution(res).collect()}
    counts = ok.birads.value_counts(dropna=False)
    assert sum(q for q, _ in got.values()) == len(ok)
    for key, n in counts.items():
        key = None if key != key else key
        assert got[key][0] == n
    stats = analytics.run_stats(res).collect()[0]
    assert stats.total_laudos == len(pdf) and stats.sucessos == len(ok)
    top = analytics.suspicious_top(res).collect()
    assert [r.posicao for r in top] == list(range(1, len(top) + 1))
    ranked = ok[ok.birads.isin(["4", "5"])].sort_values(
        ["birads", "dt_processamento", "CD_ATENDIMENTO", "CD_ORDEM"], ascending=[False, False, True, True]
    )
    assert [r.CD_ATENDIMENTO for r in top] == list(ranked.CD_ATENDIMENTO[:20])


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("a"), F.col("id").alias("b")).repartition(7)
    numbered = analytics.global_row_number(df, [F.col("a").desc(), F.col("b")], "n").orderBy("n").collect()
    expected = sorted(((r.a, r.b) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [r.n for r in numbered] == list(range(1, 501))
    assert [(r.a, r.b) for r in numbered] == expected


def test_rows_are_computed_once_to_be_numbered(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = spark.range(0, 500, 1, 7).mapInArrow(counted, "id long")
    assert analytics.global_row_number(df, [F.col("id").desc()], "n").where("n = 500 - id").count() == 500
    assert computed.value == 500


def test_utc_day_filter(spark):
    rows = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc), True, "4"),
         (dt.datetime(2024, 1, 2, 0, 0, tzinfo=dt.timezone.utc), True, "4")],
        "dt_processamento timestamp, processamento_sucesso boolean, birads string",
    )
    day = analytics._on_day(rows, dt.date(2024, 1, 1), None).collect()
    assert len(day) == 1


def test_oracle_sql(spark, data_dir):
    from laudex.plans import oracle_sql, runs

    base = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for t in ("laudos", "respostas"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    got = {
        "call_log_duplicates": runs.call_log_duplicates(read_calls(spark, base)),
        "input_contract": runs.input_contract(read_reports(spark, base)),
    }
    for name, sql in oracle_sql.QUERIES.items():
        expected = sorted(map(tuple, con.execute(sql).fetchall()), key=repr)
        actual = sorted((tuple(r) for r in got[name].collect()), key=repr)
        assert actual == expected, name
