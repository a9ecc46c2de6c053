"""Named results tables that are replaced, grow and are mended without ever being unreadable.

A table is a catalog table partitioned by load (``carga``) and by part (``parte``): rows that succeeded, and
rows that did not. New rows are always written to a fresh folder. Only then does one catalog statement
point the partition to that folder. So a failed write leaves the table as it was, readers never see half a
load, and sending failed rows again touches the small part alone. Folders that no partition names any
more are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudex.sources.sinks import found_by
from laudex.sources.tables import ID_COL

LOAD, PART = "carga", "parte"
GOOD, FAILED = "certas", "falhas"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition(load: str, part: str) -> str:
    return f"PARTITION ({LOAD} = {_quoted(load)}, {PART} = {_quoted(part)})"


def loads_of(spark: SparkSession, table: str) -> dict[tuple[str, str], str]:
    """The folder of each load and part of a table; one short entry for each. Empty without a table."""
    if not spark.catalog.tableExists(table):
        return {}
    found = {}
    for row in spark.table(table).select(LOAD, PART).distinct().collect():
        details = spark.sql(f"DESCRIBE FORMATTED {table} {_partition(row[LOAD], row[PART])}").collect()
        found[row[LOAD], row[PART]] = next(d["data_type"] for d in details if d["col_name"] == "Location")
    return found


def _written(rows: DataFrame, success: str, location: str) -> tuple[str, list[str]]:
    """Write the rows by part to a fresh folder under ``location``; returns it and the parts that have rows."""
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    part = F.when(F.col(success), GOOD).otherwise(FAILED)
    rows.withColumn(PART, part).write.partitionBy(PART).options(**found_by(ID_COL)).parquet(folder)
    back = rows.sparkSession.read.schema(rows.withColumn(PART, F.lit("")).schema).parquet(folder)
    return folder, [r[PART] for r in back.select(PART).distinct().collect()]


def save_load(rows: DataFrame, table: str, load: str, location: str, success: str, replace: bool = False) -> None:
    """Add ``rows`` as one named load, or let them take the place of the whole table and its schema.

    Columns that the table lacks are added to it, and are null for earlier loads. ``success`` names the
    boolean column that parts the rows.
    """
    spark = rows.sparkSession
    folder, parts = _written(rows, success, location)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    if replace or not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        home = _quoted(f"{location.rstrip('/')}/{uuid.uuid4().hex}")
        spark.sql(f"CREATE TABLE {table} ({columns}, {LOAD} STRING, {PART} STRING) USING parquet PARTITIONED BY ({LOAD}, {PART}) LOCATION {home}")
    known = {c.lower() for c in spark.table(table).columns}
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
    adds = " ".join(f"{_partition(load, part)} LOCATION {_quoted(f'{folder}/{PART}={part}')}" for part in parts)
    if adds:
        spark.sql(f"ALTER TABLE {table} ADD {adds}")


def mend_load(rows: DataFrame, table: str, load: str, folder: str) -> None:
    """Write ``rows`` to the new ``folder`` and let them take the place of a load's failed part."""
    rows.drop(LOAD, PART).write.options(**found_by(ID_COL)).parquet(folder)
    rows.sparkSession.sql(f"ALTER TABLE {table} {_partition(load, FAILED)} SET LOCATION {_quoted(folder)}")
    rows.sparkSession.catalog.refreshTable(table)
