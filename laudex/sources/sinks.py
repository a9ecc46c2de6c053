"""Writers for the results table and its exports.

Tables are written with Spark's own writers and committers. Nothing here deletes a path: replacing a
table points it to a new folder, and jobs that must survive stops write each attempt to a fresh folder
and record completed ones in a manifest.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def found_by(*columns: str) -> dict[str, str]:
    """Parquet write options for looking up single values: Bloom filters that let a reader pass over row groups."""
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    return options | {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether :func:`table_overwrite` has completed a table at this path."""
    return _pointer(spark, path.rstrip("/")) is not None


def _pointer(spark: SparkSession, path: str) -> str | None:
    """The folder that holds a path's current table; one short row for each write."""
    try:
        rows = spark.read.schema("numero long, pasta string").parquet(f"{path}/ponteiro").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return max(rows)["pasta"] if rows else None


def table_overwrite(
    df: DataFrame, target: str, fmt: str = "parquet", location: str | None = None, lookup: tuple[str, ...] = ()
) -> None:
    """Replace a table, schema included. ``target`` is a catalog name or, with a ``/``, a path.

    The rows go to a new folder first. Then the table is pointed there, so a write that fails leaves the old
    table readable, and so does one that is still running. ``location`` is where the files of a named table go,
    if not to the warehouse. Delta tables replace themselves in this way. ``lookup`` names columns of Parquet tables
    that single values will be looked up in.
    """
    spark = df.sparkSession
    if fmt == "delta":
        writer = df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true")
        writer.save(target) if "/" in target else writer.saveAsTable(target)
        return
    if "/" in target:
        folder = f"{target.rstrip('/')}/versoes/{uuid.uuid4().hex}"
        df.write.format(fmt).options(**found_by(*lookup)).save(folder)
        row = spark.createDataFrame([(time.time_ns(), folder)], "numero long, pasta string")
        row.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/ponteiro")
        return
    home = location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{target}-versoes"
    folder = f"{home.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.format(fmt).options(**found_by(*lookup)).save(folder)
    if spark.catalog.tableExists(target):
        if spark.table(target).schema.simpleString() == df.schema.simpleString() and spark.catalog.getTable(target).tableType == "EXTERNAL":
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(target)
            return
        spark.sql(f"DROP TABLE {target}")
    spark.catalog.createTable(target, path=folder, source=fmt, schema=df.schema)


def table_scan(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a table that :func:`table_overwrite` wrote, by catalog name or path; or a path's own files."""
    if "/" in target:
        return spark.read.format(fmt).load((None if fmt == "delta" else _pointer(spark, target.rstrip("/"))) or target)
    return spark.table(target)


def materialize_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so expensive steps (model calls) never rerun.

    Later branches read the written files; a lost executor re-reads them instead of
    recomputing the lineage.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def json_lines(df: DataFrame, nested: dict[str, Column] | None = None) -> DataFrame:
    """One JSON text per row (column ``value``), keeping null fields as JSON null.

    ``nested`` maps output names to variant columns written as nested JSON values instead
    of escaped strings.
    """
    nested = nested or {}
    cols = [nested[c].alias(c) if c in nested else F.col(c) for c in df.columns]
    cols += [v.alias(k) for k, v in nested.items() if k not in df.columns]
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def write_json_lines(df: DataFrame, path: str, nested: dict[str, Column] | None = None) -> None:
    """Write UTF-8 JSON Lines files; non-ASCII characters are written as themselves."""
    json_lines(df, nested).write.mode("errorifexists").option("compression", "none").text(path)
