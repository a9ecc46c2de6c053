"""CSV export files held as text in a table column, parsed into report rows with Spark built-ins.

Each file's text is split into records by one regular expression that treats a quoted field,
``""`` escapes and line breaks inside quotes as part of a record, so records end only at LF or
CRLF outside quotes. Possessive quantifiers keep the match linear and free of deep recursion
on 20,000-character reports. Each record is cut into fields in the same way: double-quote quoting
with ``""`` escapes, and an unquoted empty field read as null while a quoted empty one stays ``''``.

The header record names the columns, so output columns follow the seven report names whatever
the header order. One file is one input row, so files are parsed in parallel and a file never
needs to fit anywhere but in its own task. Exports compress so well that one split of a table can hold
thousands of them, so they are dealt over all cores first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudex.sources.tables import ID_COL, REPORT_COLUMNS, TEXT_COL

# A record: quoted fields (with "" escapes and any line breaks), unquoted text, or a CR not
# followed by LF; then the record end: CRLF, LF or the end of the text.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+"|[^"\r\n]++|\r(?!\n))*+)(?:\r\n|\n|$)'
# A field with the comma before it; a comma is put before the first one.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)(?=,|$)'


def record_fields(record: Column) -> Column:
    """The fields of a record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def _value(field: Column) -> Column:
    """A field's text: null when empty without quotes, unescaped when quoted."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).when(field != "", field)


def record_values(record: Column) -> Column:
    """The texts of a record's fields."""
    return F.transform(record_fields(record), _value)


def is_whole(record: Column) -> Column:
    """Whether the fields make up all of the record; a stray quote breaks that."""
    return F.length(F.array_join(record_fields(record), ",")) == F.length(record)


def _files(exports: DataFrame, name_col: str, text_col: str) -> DataFrame:
    text = F.regexp_replace(F.col(text_col), "^\\x{FEFF}", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: r != "")
    return exports.select(F.col(name_col).alias("nome_arquivo"), records.alias("_all")).select(
        "nome_arquivo",
        record_values(F.try_element_at("_all", F.lit(1))).alias("_header"),
        F.slice("_all", 2, 2147483647).alias("_records"),
    )


def csv_scan(exports: DataFrame, name_col: str = "nome_arquivo", text_col: str = "conteudo",
             columns: tuple[str, ...] = REPORT_COLUMNS) -> DataFrame:
    """One row per data record of every file: file name, 1-based record number, report columns.

    A leading byte-order mark is dropped and empty lines are skipped. Values are kept exactly
    as written. Files may have any number of columns, in any order; one that a file lacks is null.
    :func:`csv_problems` tells which files and records are not sound.
    """
    if not exports.isStreaming:
        exports = exports.repartition(4 * exports.sparkSession.sparkContext.defaultParallelism, name_col)
    rows = _files(exports, name_col, text_col).select("nome_arquivo", "_header", F.posexplode("_records").alias("_pos", "_rec"))
    rows = rows.select("nome_arquivo", (F.col("_pos") + 1).cast("int").alias("linha"), "_header", record_fields(F.col("_rec")).alias("_f"))

    def pick(name: str) -> Column:
        place = F.array_position("_header", F.lit(name)).cast("int")
        return _value(F.when(place > 0, F.try_element_at("_f", F.nullif(place, F.lit(0)))))

    return rows.select("nome_arquivo", "linha", *[pick(c).alias(c) for c in columns])


def csv_problems(exports: DataFrame, name_col: str = "nome_arquivo", text_col: str = "conteudo",
                 required: tuple[str, ...] = (ID_COL, TEXT_COL)) -> DataFrame:
    """What is wrong with the files: missing required columns (``linha`` 0), and records with a
    stray quote or another number of fields than the header."""
    files = _files(exports, name_col, text_col)
    missing = F.array_except(F.array(*map(F.lit, required)), F.coalesce("_header", F.array().cast("array<string>")))
    columns = files.select("nome_arquivo", F.lit(0).alias("linha"), F.explode(missing).alias("_c"))
    records = files.select("nome_arquivo", F.size("_header").alias("_n"), F.posexplode("_records").alias("_pos", "_rec"))
    problem = F.when(~is_whole(F.col("_rec")), F.lit("aspas fora do lugar")).when(
        F.size(record_fields(F.col("_rec"))) != F.col("_n"), F.lit("número de campos diferente do cabeçalho")
    )
    records = records.select("nome_arquivo", (F.col("_pos") + 1).cast("int").alias("linha"), problem.alias("problema"))
    return columns.select("nome_arquivo", "linha", F.concat(F.lit("falta a coluna "), "_c").alias("problema")).unionByName(
        records.where(F.col("problema").isNotNull())
    )
