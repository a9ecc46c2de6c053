"""One ready function of (spark, base folder) for each training-data operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudex.llm import decontaminate, language, lexical, licenses, mixing, pages, quality, simhash, substring, tokens, topk, urls
from laudex.llm.common import scratch_path, table


#: Web rules of the corpus: English pages of one site only from its main host, no French or
#: Spanish pages from one network.
URL_RULES = (
    urls.Rule(urls.ALLOW, "com"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge the address of every web page by the corpus's allow and block rules."""
    addresses = table(spark, base, "pages").select("page_id", "url")
    return urls.filter_urls(addresses, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items and how well they agree."""
    return decontaminate.benchmark_overlaps(table(spark, base, "documents"), table(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document by a model that learns from heuristic labellers."""
    docs = table(spark, base, "documents")
    return quality.score_quality(docs, quality.train_quality_model(docs))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many copies of each document a mix by source weights takes."""
    return mixing.mix_sources(table(spark, base, "documents"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.license_lines(table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return topk.nearest(table(spark, base, "embeddings"), every=50)


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each one lies."""
    path = scratch_path(spark, "tokens")
    tokens.write_tokens(table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return tokens.with_checksum(tokens.read_tokens(spark, path))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of what is left."""
    cleaned = substring.remove_repeats(table(spark, base, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a fifth of them."""
    docs = table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_language(docs, model, [F.col("doc_id"), held_out.alias("held_out")])


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Group all documents by linked SimHash fingerprints."""
    groups = simhash.simhash_groups(table(spark, base, "documents"))
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match each benchmark item's wording best."""
    return lexical.best_documents(table(spark, base, "documents"), table(spark, base, "benchmark"))


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(table(spark, base, "pages"))
