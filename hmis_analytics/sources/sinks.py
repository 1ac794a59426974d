"""Writers of the published datasets.

Writes are parallel: no ``coalesce(1)``. A partitioned write first asks
AQE to rebalance rows on the partition columns, which splits a hot
partition over several tasks and merges tiny ones, so a health area that
holds a third of the rows does not end up in one writer task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hmis_analytics.session import new_run_dir, settings

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 64


def write_table(df: DataFrame, path: str) -> None:
    """Replace the dataset at ``path``; an empty result is written too."""
    df.write.mode("overwrite").parquet(path)


def staged(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """The rows computed once and kept as Parquet in ``folder``, or in a fresh shared one.

    Wide rows take a fraction of the disk that a checkpoint of them takes.
    """
    path = f"{folder or new_run_dir(df.sparkSession, label)}/{label}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """Write like :func:`write_table` and return the row count of the same pass.

    The count is observed in the write's own (final) stage, whose task
    results Spark applies once even when tasks are retried.
    """
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def write_partitioned(
    df: DataFrame, path: str, keys: list[str], mode: str = "overwrite", dynamic: bool = False, gathered: bool = False
) -> None:
    """Write ``df`` partitioned by ``keys``; NULL keys get their own folder.

    ``dynamic`` replaces only the partitions present in ``df`` and leaves the
    others in place. ``gathered`` rows already lie together by key, so that
    every task holds few partitions; they are written where they are, with a
    file of each partition open, so that wide rows are neither moved nor sorted.
    """
    rows = df if gathered else df.hint("rebalance", *keys)
    writer = rows.write.mode(mode).partitionBy(*keys)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with settings(df.sparkSession, {OPEN_FILES_CONF: OPEN_FILES} if gathered else {}):
        writer.parquet(path)
