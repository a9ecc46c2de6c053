"""Two models in a row: a fast one for every report, a large one only where the fast one fails or is in doubt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.plans.analytics import REVIEW_THRESHOLD, in_review
from laudex.plans.reports import calls_of
from laudex.plans.structure import DEFAULT_MODEL, structure_reports
from laudex.sources.tables import ID_COL, ORDER_COL, REPORT_COLUMNS

FAST_MODEL = "llm-rapido-8b"
OUTCOME = ("modelo_llm", "processamento_sucesso", "laudo_estruturado", "error_kind", "birads", "acr", "num_achados", "confianca_media")
_READ = ("birads", "acr", "num_achados", "confianca_media")


def is_settled(threshold: float = REVIEW_THRESHOLD) -> Column:
    """True where a flagged results row succeeded and needs no second look; never null."""
    return F.col("processamento_sucesso") & ~F.coalesce(in_review(threshold), F.lit(False))


def model_cascade(
    first: DataFrame, calls: DataFrame, runs: DataFrame, large: str = DEFAULT_MODEL, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Each report's outcome, and how many model calls (``chamadas``) it took.

    ``first`` is the stored results table of the fast model with ``tem_erros_validacao``; it is read twice. Blank
    reports take no call and settled ones a single one. All others take the ``large`` model's outcome, unless only the fast
    model succeeded. Only their calls of the large model are looked up and parsed.
    """
    blank = F.coalesce(F.col("error_kind") == "blank", F.lit(False))
    done = blank | is_settled(threshold)
    kept = first.filter(done).select(
        ID_COL, ORDER_COL, F.when(blank, 0).otherwise(1).alias("chamadas"),
        *[F.when(~blank, F.col(c)).alias(c) if c == "modelo_llm" else F.col(c) for c in OUTCOME],
    )
    again = first.filter(~done).select(*REPORT_COLUMNS, *[F.col(c).alias(f"_fast_{c}") for c in OUTCOME])
    redone = structure_reports(again, calls_of(again, calls), runs, large, keep=tuple(again.columns), fields=_READ)
    fast = ~F.col("processamento_sucesso") & F.col("_fast_processamento_sucesso")
    second = redone.select(
        ID_COL, ORDER_COL, F.lit(2).alias("chamadas"), *[F.when(fast, F.col(f"_fast_{c}")).otherwise(F.col(c)).alias(c) for c in OUTCOME]
    )
    return kept.unionByName(second).select(ID_COL, ORDER_COL, "modelo_llm", "chamadas", *OUTCOME[1:])
