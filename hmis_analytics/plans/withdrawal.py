"""Taking faulty export documents back out of the current-values fact.

The fact holds one observation per key, with the document it came from, so
the fact itself tells which keys a withdrawal touches. Only those keys look
for another record among all deliveries, and only their months are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hmis_analytics.operators.ingest import OBSERVATION_KEY
from hmis_analytics.plans.incremental import MONTH, in_months, key_month, latest_by_month, replace_fact_months
from hmis_analytics.sources.sinks import staged


def _per_month(rows: DataFrame, keys: list[str] | None = None) -> dict[str | None, int]:
    """Rows (or distinct ``keys``) of each month; there are only as many months as history has."""
    found = rows.select(MONTH, *keys).distinct() if keys else rows
    return {r[MONTH]: r["count"] for r in found.groupBy(MONTH).count().collect()}


def _of_keys(records: DataFrame, keys: DataFrame) -> DataFrame:
    """The records of the given observation keys; NULL parts are equal."""
    k = keys.select(*[F.col(c).alias(f"_{c}") for c in OBSERVATION_KEY])
    same = [records[c].eqNullSafe(k[f"_{c}"]) for c in OBSERVATION_KEY]
    return records.join(k, same, "left_semi")


def withdraw_documents(
    spark: SparkSession,
    fact_path: str,
    schema: StructType,
    records: DataFrame,
    faulty: DataFrame,
    build_fact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Make the fact at ``fact_path`` what it would be had the ``faulty`` documents never arrived.

    ``records`` are the valid rows of all deliveries, ``faulty`` has the
    ``export_id`` of each document to withdraw, and ``build_fact`` turns valid
    rows into fact rows. Returns, per month of the fact before, its rows before
    and after, and how many keys got an earlier record back or went for good.

    Months are replaced one by one, and what is left to do is read from the
    fact, so a run that was cut off can simply be repeated. A month that loses
    its last row becomes a partition without rows.
    """
    fact = spark.read.schema(schema).parquet(fact_path)
    faulty = faulty.select("export_id").distinct()
    rows_before = _per_month(fact)

    touched = staged(fact.join(faulty, "export_id", "left_semi").select(MONTH, *OBSERVATION_KEY).distinct(), "touched")
    lost = _per_month(touched)
    restored: dict[str | None, int] = {}
    rows_after = dict(rows_before)
    if lost:
        months = list(lost)
        remaining = key_month(records).where(in_months(months)).drop(MONTH).join(faulty, "export_id", "left_anti")
        replacements = staged(latest_by_month(_of_keys(remaining, touched)), "replacements")
        restored = _per_month(key_month(replacements))
        kept = fact.where(in_months(months)).join(faulty, "export_id", "left_anti")
        # Materialised before the folders that it is read from are replaced.
        rebuilt = staged(kept.select(*schema.names).unionByName(build_fact(replacements).select(*schema.names)), "rebuilt")
        filled = _per_month(rebuilt)
        replace_fact_months(rebuilt, fact_path, gathered=True)
        for month in months:
            rows_after[month] = filled.get(month, 0)
            if month not in filled:
                folder = f"{fact_path}/{MONTH}={month or '__HIVE_DEFAULT_PARTITION__'}"
                rebuilt.drop(MONTH).limit(0).write.mode("overwrite").parquet(folder)

    result = [
        (m, n, rows_after[m], restored.get(m, 0), lost.get(m, 0) - restored.get(m, 0)) for m, n in rows_before.items()
    ]
    return spark.createDataFrame(
        result, f"{MONTH} string, rows_before long, rows_after long, keys_restored long, keys_removed long"
    )
