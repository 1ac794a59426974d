"""How monthly volumes looked at the end of each later month, as documents and corrections arrived.

Records form a log: each version of an observation is known from the month in
which its document was received. Per key, the version that counts is the
greatest so far in the order of current values, so the log turns into
changes: in one month a version comes in, and the one it replaces goes out.
The changes are summed per volume and month, and every later month adds them
up. The records are read once, however many months there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hmis_analytics.functions import exact, period_start, year_month_label
from hmis_analytics.operators import hierarchy, metadata, quality, star
from hmis_analytics.operators.dedup import version_order
from hmis_analytics.operators.ingest import OBSERVATION_KEY
from hmis_analytics.plans.chain import RecordChain

VOLUME = ["health_area", "year_month"]


def version_changes(rows: DataFrame, value_exports: DataFrame) -> DataFrame:
    """Per key and month of receipt in which its current value changed: the new value, and the one it replaced.

    ``known`` is the month's ``yyyy-MM``; ``sign`` is 1 for the value that
    comes in and -1 for the one that goes out. Records without an envelope
    are left out, as nobody knows when they arrived.
    """
    received = value_exports.select("export_id", year_month_label("received_at").alias("known"))
    best = (
        rows.join(received, "export_id")
        .groupBy(*OBSERVATION_KEY, "known")
        .agg(F.max(version_order(carry=[])).alias("best"))
    )
    # A key has at most one row per month of receipt here, so its window is short.
    by_month = Window.partitionBy(*OBSERVATION_KEY).orderBy("known")
    so_far = F.max("best").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("best").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    changed = best.select(*OBSERVATION_KEY, "known", so_far.alias("new"), before.alias("old")).where("old is null or new <> old")
    versions = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))
    return (
        changed.withColumn("x", F.explode(versions))
        .where("x.v is not null")
        .select(*OBSERVATION_KEY, "known", "x.sign", F.col("x.v.raw_value").alias("raw_value"))
    )


def restatement_history(chain: RecordChain, rows: DataFrame, value_exports: DataFrame) -> DataFrame:
    """Per month of knowledge, health area and month: fact rows and volume as known at that month's end.

    ``rows`` are the valid rows of all deliveries; ``chain`` supplies the lookups.
    """
    changes = version_changes(rows, value_exports)
    placed = hierarchy.finish_hierarchy(
        metadata.resolve_metadata(changes, chain.elements, chain.combos, chain.org_dim, chain.tables.org_units_rows)
    )
    typed = quality.with_typed_value(placed).withColumn("period_start", period_start("period"))
    fact = star.attach_programs(typed, chain.tables.programs)
    value, sign = exact(F.col("typed_value")), F.col("sign")
    steps = fact.groupBy(*VOLUME, "known").agg(
        F.sum(sign).alias("rows"),
        F.sum(F.when(value.isNotNull(), sign)).alias("typed"),
        F.sum(value * sign).alias("volume"),
    )
    # From here on there is one row per volume and month of receipt.
    months = value_exports.agg(F.collect_set(year_month_label("received_at"))).scalar()
    held = steps.groupBy(*VOLUME).agg(F.collect_list(F.struct("known", "rows", "typed", "volume")).alias("steps"))
    known = held.withColumn("known_month", F.explode(months)).select(
        "*", F.explode(F.filter("steps", lambda s: s["known"] <= F.col("known_month"))).alias("s")
    )
    return known.groupBy("known_month", *VOLUME).agg(
        F.sum("s.rows").alias("rows"),
        F.when(F.sum("s.typed") > 0, F.round(F.sum("s.volume"), 2).cast("double")).alias("total_service_volume"),
    )
