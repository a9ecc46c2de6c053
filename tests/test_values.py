"""Values of the report queries over one small table worked out by hand.

All report texts, notes and replies are made up for the tests.
"""

import datetime as dt
import hashlib
import json

import pytest

from laudex.operators import fields
from laudex.operators.extract import blank_guard, prompt_build
from laudex.plans import reports
from laudex.sources.sinks import materialize_once
from laudex.sources.tables import read_calls, read_exports, read_runs
from laudex.streaming.exports import stream_structure_exports

BIG, SMALL = "llm-grande-70b", "llm-rapido-8b"
MEAN = pytest.approx((0.9 + 0.6 + 0.95) / 3)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_stream_goes_on_after_a_stop(spark, data_dir, scratch):
    """Files that arrive after a stop are added once, and the whole equals a batch load."""
    base = f"{data_dir}/sf0.001"
    exports, calls, all_runs = read_exports(spark, base), read_calls(spark, base), read_runs(spark, base)
    first = exports.agg({"nome_arquivo": "min"}).first()[0]
    for part in (exports.nome_arquivo == first, exports.nome_arquivo != first):
        exports.filter(part).write.mode("append").parquet(f"{scratch}/landing")
        streamed = stream_structure_exports(spark, f"{scratch}/landing", calls, all_runs, f"{scratch}/table", f"{scratch}/progress")
    loaded, _ = reports.append_exports(spark, exports, calls, all_runs, f"{scratch}/batch")
    assert sorted(rows(streamed, *loaded.columns), key=repr) == sorted(rows(loaded), key=repr)
