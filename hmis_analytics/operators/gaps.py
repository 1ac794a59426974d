"""Reporting gaps: silent facility-months, runs of them, silent elements.

The month grid is every calendar month between the earliest and latest
observed month (two scalars). Each facility gets its months by exploding a
month sequence, a bounded per-row expansion; reported facility-months are
then removed with an anti join on (unit, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hmis_analytics.functions import period_start, year_month_label
from hmis_analytics.operators.joins import bounded, broadcast_if_small
from hmis_analytics.operators.metadata import element_entries
from hmis_analytics.operators.quality import program_bridge


def observed_span(rows: DataFrame):
    """Earliest and latest month start over the rows' periods (may be None)."""
    span = rows.select(period_start("period").alias("s")).agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    return span["lo"], span["hi"]


def missing_reports(rows: DataFrame, org_units: DataFrame) -> DataFrame:
    """Facility-months of the observed span with no record at all."""
    lo, hi = observed_span(rows)
    facilities = org_units.where(F.col("level") == 4).select(F.col("id").alias("orgUnit_uid")).distinct()
    if lo is None:
        return facilities.select("orgUnit_uid", F.lit(None).cast("string").alias("year_month")).limit(0)
    months = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH"))
    grid = facilities.select("orgUnit_uid", F.explode(months).alias("m")).select(
        "orgUnit_uid", year_month_label("m").alias("year_month")
    )
    reported = (
        rows.select("orgUnit_uid", year_month_label(period_start("period")).alias("year_month"))
        .where(F.col("year_month").isNotNull())
        .distinct()
    )
    return grid.join(reported, ["orgUnit_uid", "year_month"], "left_anti")


def consecutive_missing_months(missing: DataFrame, min_months: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_months`` consecutive missing months per unit.

    Gaps and islands: month index minus the row number is constant within a
    run. A window per unit holds at most the months of the span.
    """
    m = F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int")
    w = Window.partitionBy("orgUnit_uid").orderBy("_m")
    runs = (
        missing.withColumn("_m", m)
        .withColumn("_run", F.col("_m") - F.row_number().over(w))
        .groupBy("orgUnit_uid", "_run")
        .agg(
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
        )
    )
    return runs.where(F.col("months") >= min_months).select("orgUnit_uid", "first_month", "last_month", "months")


def first_last_report(rows: DataFrame) -> DataFrame:
    """Per reporting unit: first and last month, months reported, rows."""
    ym = year_month_label(period_start("period"))
    return (
        rows.withColumn("_ym", ym)
        .where(F.col("_ym").isNotNull())
        .groupBy("orgUnit_uid")
        .agg(
            F.min("_ym").alias("first_month"),
            F.max("_ym").alias("last_month"),
            F.count_distinct("_ym").alias("months_reported"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def silent_elements(metadata_exports: DataFrame, rows: DataFrame) -> DataFrame:
    """Elements of the latest snapshot for which no record exists."""
    elements = element_entries(metadata_exports).select(
        F.col("id").alias("dataElement_uid"), F.col("name").alias("dataElement_name")
    ).distinct()
    seen = rows.select("dataElement_uid").distinct()
    return elements.join(seen, "dataElement_uid", "left_anti")


def missing_indicators(fact: DataFrame, programs: DataFrame) -> DataFrame:
    """Expected elements a country reported no typed value for in one of its months.

    Expected elements come from the (bounded) programmes and months from the
    fact, so the pairs per country are at most elements × months.
    """
    expected = (
        program_bridge(programs)
        .where(F.col("dataElement_uid").isNotNull())
        .select("country", "dataElement_uid")
        .distinct()
    )
    months = (
        fact.where(F.col("country_name").isNotNull() & F.col("year_month").isNotNull())
        .select(F.col("country_name").alias("country"), "year_month")
        .distinct()
    )
    wanted = months.join(bounded(expected), "country")
    reported = (
        fact.where(F.col("typed_value").isNotNull() & F.col("country_name").isNotNull())
        .select(F.col("country_name").alias("country"), "year_month", "dataElement_uid")
        .distinct()
    )
    return wanted.join(reported, ["country", "year_month", "dataElement_uid"], "left_anti").select(
        "country", "year_month", "dataElement_uid"
    )


def program_country_mismatch(programs: DataFrame, org_units: DataFrame, org_units_rows: int) -> DataFrame:
    """Programmes whose country text names no level-1 unit (NULL always qualifies)."""
    countries = org_units.where(F.col("level") == 1).select(F.col("name").alias("country")).distinct()
    return (
        programs.select(F.col("id").alias("program_uid"), "country")
        .distinct()
        .join(broadcast_if_small(countries, org_units_rows), "country", "left_anti")
        .select("program_uid", "country")
    )


def element_program_overlap(programs: DataFrame) -> DataFrame:
    """Elements listed by two or more programme ids of one country."""
    return (
        program_bridge(programs)
        .where(F.col("dataElement_uid").isNotNull())
        .groupBy("country", "dataElement_uid")
        .agg(F.array_sort(F.collect_set("program_uid")).alias("programs"))
        .withColumn("n", F.size("programs").cast("long"))
        .where(F.col("n") >= 2)
    )
