"""Session settings and shared storage locations.

Long jobs write intermediate tables to the shared folder the cluster names in
``spark.checkpoint.dir``; the library never invents a machine-local folder. Tests and local runs
that have no such setting call :func:`ensure_checkpoint_dir` with a scratch folder of their own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session has none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:  # older sessions have no getter
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate tables"
        )
    return str(value).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` where none is configured."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback.rstrip("/")


def work_path(spark: SparkSession, job: str, *key_parts: str) -> str:
    """A folder under the checkpoint folder for one job and one set of inputs.

    The inputs are hashed into the name, so a rerun over the same inputs resumes in the same
    place while different inputs never share state.
    """
    return f"{checkpoint_dir(spark)}/laudex/{job}/{text_key(*key_parts)}"


def text_key(*parts: str) -> str:
    """A short file-name part that stands for the given texts."""
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def content_key(*tables: DataFrame) -> str:
    """A short text that changes with the rows of the tables, but not with their order or their files."""
    parts = []
    for df in tables:
        row = F.xxhash64(*[F.col(f"`{c}`").cast("string") if t.startswith("map") else F.col(f"`{c}`") for c, t in df.dtypes])
        sums = df.select(row.alias("h")).agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("h", F.lit(1)))).first()
        parts += [repr(df.dtypes), *map(str, sums)]
    return text_key(*parts)
