"""Monthly time series: month-over-month, rolling, year-over-year, year to date, anomalies.

Every series first sums the fact to one point per key and calendar month,
so windows run over at most one row per month of a key, never over raw
rows; a hot facility or a NULL district cannot blow up one window
partition. Frames are ranges over a month index, so a missing month is a
real gap rather than the previous row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hmis_analytics.functions.calendar import month_index_of_label

def _tv():
    return F.col("typed_value")


def monthly_totals(fact: DataFrame, keys: list[str], require_non_null: list[str] = ()) -> DataFrame:
    """Sum of non-NULL typed values per ``keys`` and ``year_month``, with a month index."""
    rows = fact.where(_tv().isNotNull() & F.col("year_month").isNotNull())
    for c in require_non_null:
        rows = rows.where(F.col(c).isNotNull())
    return (
        rows.groupBy(*keys, "year_month")
        .agg(F.sum(_tv()).alias("total"))
        .withColumn("_m", month_index_of_label("year_month"))
    )


def _by_month(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("_m")


def _change(current, before):
    return F.when(before != 0, F.try_divide(current - before, before) * 100)


def month_over_month(fact: DataFrame) -> DataFrame:
    """Change of each element's monthly district total against the month before."""
    keys = ["dataElement_uid", "district_uid"]
    points = monthly_totals(fact, keys, ["district_uid"])
    prev = F.max("total").over(_by_month(keys).rangeBetween(-1, -1))
    return points.withColumn("prev_total", prev).select(
        *keys, "year_month", "total", "prev_total", _change(F.col("total"), F.col("prev_total")).alias("mom_pct")
    )


def rolling_average(fact: DataFrame, months: int = 3) -> DataFrame:
    """Mean of the monthly totals of this and the previous ``months - 1`` calendar months."""
    keys = ["orgUnit_uid", "dataElement_uid"]
    points = monthly_totals(fact, keys)
    avg = F.avg("total").over(_by_month(keys).rangeBetween(-(months - 1), 0))
    return points.select(*keys, "year_month", "total", avg.alias("rolling_3m_avg"))


def year_over_year(fact: DataFrame) -> DataFrame:
    """Monthly country total of each element against the same month a year before."""
    keys = ["country_name", "dataElement_uid"]
    points = monthly_totals(fact, keys)
    before = F.max("total").over(_by_month(keys).rangeBetween(-12, -12))
    return points.withColumn("total_year_before", before).select(
        *keys,
        "year_month",
        "total",
        "total_year_before",
        _change(F.col("total"), F.col("total_year_before")).alias("yoy_pct"),
    )


def year_to_date(fact: DataFrame) -> DataFrame:
    """Monthly and year-to-date volume per country and health area."""
    keys = ["country_name", "health_area"]
    points = monthly_totals(fact, keys).withColumnRenamed("total", "month_total")
    w = (
        Window.partitionBy(*keys, F.substring("year_month", 1, 4))
        .orderBy("_m")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return points.select(*keys, "year_month", "month_total", F.sum("month_total").over(w).alias("ytd_total"))


def rate_trend(rates: DataFrame) -> DataFrame:
    """Three-month rolling mean of each country's reporting rate (exact months only)."""
    from hmis_analytics.functions import is_exact_month

    rows = rates.where(is_exact_month("period")).withColumn(
        "_m", F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 5, 2).cast("int") - 1
    )
    w = Window.partitionBy("country_name").orderBy("_m").rangeBetween(-2, 0)
    return rows.select(
        "country_name", "period", "reporting_rate_percent", F.avg("reporting_rate_percent").over(w).alias("rolling_3m_rate")
    )


def anomalies(fact: DataFrame, months: int = 12, sigmas: float = 3.0, min_history: int = 6) -> DataFrame:
    """Flag monthly unit-element totals far from their previous ``months`` months.

    History is the totals of the same unit and element 1 to ``months``
    calendar months before; a point is anomalous with at least
    ``min_history`` history points, a positive sample deviation and a
    distance from the mean above ``sigmas`` deviations.
    """
    keys = ["orgUnit_uid", "dataElement_uid"]
    points = monthly_totals(fact, keys)
    w = _by_month(keys).rangeBetween(-months, -1)
    flagged = points.select(
        *keys,
        "year_month",
        "total",
        F.count("total").over(w).alias("hist_points"),
        F.avg("total").over(w).alias("hist_mean"),
        F.stddev_samp("total").over(w).alias("hist_sd"),
    )
    is_anomaly = F.coalesce(
        (F.col("hist_points") >= min_history)
        & (F.col("hist_sd") > 0)
        & (F.abs(F.col("total") - F.col("hist_mean")) > sigmas * F.col("hist_sd")),
        F.lit(False),
    )
    return flagged.withColumn("is_anomaly", is_anomaly)


def anomaly_summary(flagged: DataFrame, min_history: int = 6) -> DataFrame:
    """Points, anomalies and checked points per element and month."""
    return flagged.groupBy("dataElement_uid", "year_month").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if("is_anomaly").alias("anomalies"),
        F.count_if(F.col("hist_points") >= min_history).alias("checked"),
    )


def completeness_trend(by_country: DataFrame) -> DataFrame:
    """Three-month rolling mean of each country's mean completeness (exact months only)."""
    from hmis_analytics.functions import is_exact_month

    rows = by_country.where(is_exact_month("period")).withColumn(
        "_m", F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 5, 2).cast("int") - 1
    )
    w = Window.partitionBy("country_name").orderBy("_m").rangeBetween(-2, 0)
    return rows.select(
        "country_name",
        "period",
        "avg_completeness_percent",
        F.avg("avg_completeness_percent").over(w).alias("rolling_3m_completeness"),
    )
