"""Turns a raw document table into a clean, mixed and tokenised training corpus.

Each stage takes the documents that the one before it kept and returns them with the columns of
``documents``; the last one writes the token files and returns where each document lies in them.
Between stages the documents are written as Parquet, so a stage can be run again by itself.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudex.llm import decontaminate, language, mixing, simhash, tokens
from laudex.llm.common import scratch_path, stored, table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: A language below this probability is a guess.
LEAST_SCORE = 0.4


def with_rows(docs: DataFrame) -> DataFrame:
    """The documents with a ``row`` key, which tells repeated ids apart.

    In files, a row's place is its key, so nothing needs to be written. Other documents are numbered
    and written once: numbers made anew in each job would change with the number of cores.
    """
    try:
        return docs.select(*COLUMNS, F.concat_ws(":", "_metadata.row_index", "_metadata.file_path").alias("row"))
    except AnalysisException:
        return stored(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the model can tell; the others keep all their columns.

    Null texts and texts without a letter are in no language. If no document names its language,
    there is nothing to learn and nothing to tell apart, and all documents stay.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.select(*COLUMNS)
    judged = language.identify_language(docs, model, [F.col(c) for c in COLUMNS])
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of linked fingerprints: the one with the smallest id.

    Documents without words are equal to each other, so one of them stays.
    """
    numbered = with_rows(docs)
    groups = simhash.simhash_groups(numbered, keys=("row", "doc_id"))
    first = groups.groupBy("root").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    return numbered.join(first, "row", "left_semi").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null and empty texts hold none."""
    numbered = with_rows(docs)
    leaks = decontaminate.benchmark_overlaps(numbered, table(spark, sf_dir, "benchmark"), key="row")
    return numbered.join(leaks, "row", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for, or not at all.

    Null sources are a source of their own. Texts without words count for nothing towards the weights.
    """
    numbered = with_rows(docs)
    copies = mixing.mix_sources(numbered, keys=("row",)).where("copies > 0").select("row", "copies")
    return numbered.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files; returns ``doc_id``, ``start``, ``n_tokens`` and a checksum.

    Null and empty texts are written as an end id alone.
    """
    path = scratch_path(spark, "corpus-tokens")
    tokens.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return tokens.with_checksum(tokens.read_tokens(spark, path))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
