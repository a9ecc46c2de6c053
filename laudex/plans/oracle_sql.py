"""Reference SQL kept beside the queries it states, gathered by query name."""

from __future__ import annotations

from laudex.plans.runs import DUPLICATE_CALLS_SQL, REPEATED_IDS_SQL

QUERIES = {
    "call_log_duplicates": DUPLICATE_CALLS_SQL,
    "input_contract": REPEATED_IDS_SQL,
}
