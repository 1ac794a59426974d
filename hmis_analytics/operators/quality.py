"""Typing, reporting lag, quality flags and facility completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hmis_analytics.functions import (
    is_exact_month,
    is_explicit_zero,
    is_late,
    is_missing,
    parse_local_time,
    parse_update_time,
    percent,
    period_end,
    period_start,
    typed_value,
    year_month_label,
)
from hmis_analytics.functions.values import PARSED_TYPES
from hmis_analytics.operators.joins import bounded, broadcast_if_small


def with_typed_value(rows: DataFrame) -> DataFrame:
    """Adds ``typed_value`` from ``raw_value`` and ``valueType``."""
    return rows.withColumn("typed_value", typed_value("raw_value", "valueType"))


def with_reporting_lag(rows: DataFrame) -> DataFrame:
    """Adds period bounds, parsed update time and days after the period end."""
    start = period_start("period")
    updated_on = F.to_date(parse_local_time("lastUpdated"))
    return rows.withColumns(
        {
            "period_start": start,
            "period_end": period_end(start),
            "lastUpdated_ts": parse_update_time("lastUpdated"),
            "lastUpdated_date": updated_on,
            "days_since_period_end": F.datediff(updated_on, period_end(start)),
        }
    )


def with_quality_flags(rows: DataFrame, late_after_days: int = 60) -> DataFrame:
    """Adds the late, explicit-zero and missing flags (needs the lag)."""
    return rows.withColumns(
        {
            "is_late_reported": is_late("days_since_period_end", late_after_days),
            "is_explicit_zero": is_explicit_zero("raw_value"),
            "is_missing_value": is_missing("raw_value"),
        }
    )


def program_bridge(programs: DataFrame) -> DataFrame:
    """One row per listed element of each programme row (repeats kept)."""
    return programs.select(
        F.col("id").alias("program_uid"),
        F.col("healthArea").alias("health_area"),
        F.col("country"),
        F.explode("dataElements").alias("dataElement_uid"),
    )


def expected_indicators(programs: DataFrame) -> DataFrame:
    """Per country text, the distinct non-NULL elements its programmes list."""
    return (
        program_bridge(programs)
        .groupBy("country")
        .agg(F.count_distinct("dataElement_uid").alias("expected_indicators"))
    )


COMPLETENESS_KEYS = ["orgUnit_uid", "facility_name", "country_name", "period"]


def with_expected_indicators(groups: DataFrame, programs: DataFrame) -> DataFrame:
    expected = bounded(expected_indicators(programs))
    return groups.join(expected, groups["country_name"] == expected["country"], "left").select(
        *COMPLETENESS_KEYS,
        "reported_count",
        "reported_set",
        "country",
        "expected_indicators",
        percent(F.col("reported_count"), F.col("expected_indicators")).alias("completeness_percent"),
    )


def facility_completeness(typed_rows: DataFrame, programs: DataFrame) -> DataFrame:
    """Typed values reported per unit and period against the country's expectation.

    Counts rows, repeats included, so the percentage can exceed 100.
    """
    groups = (
        typed_rows.where(F.col("typed_value").isNotNull())
        .groupBy(*COMPLETENESS_KEYS)
        .agg(
            F.count(F.lit(1)).alias("reported_count"),
            F.sort_array(F.collect_set("dataElement_uid")).alias("reported_set"),
        )
    )
    return with_expected_indicators(groups, programs)


def facility_completeness_strict(typed_rows: DataFrame, programs: DataFrame) -> DataFrame:
    """Completeness over distinct expected elements only; at most 100 percent."""
    expected_pairs = bounded(
        program_bridge(programs)
        .where(F.col("dataElement_uid").isNotNull())
        .select(F.col("country").alias("country_name"), "dataElement_uid", F.lit(True).alias("listed"))
        .distinct()
    )
    listed_element = F.when(F.col("listed"), F.col("dataElement_uid"))
    groups = (
        typed_rows.where(F.col("typed_value").isNotNull())
        .join(expected_pairs, ["country_name", "dataElement_uid"], "left")
        .groupBy(*COMPLETENESS_KEYS)
        .agg(
            F.count_distinct(listed_element).alias("reported_count"),
            F.sort_array(F.collect_set(listed_element)).alias("reported_set"),
        )
    )
    return with_expected_indicators(groups, programs)


def unparseable_values(typed_rows: DataFrame) -> DataFrame:
    """Non-missing values of a parsed type that do not parse."""
    return typed_rows.where(
        F.col("valueType").isin(PARSED_TYPES) & ~is_missing("raw_value") & F.col("typed_value").isNull()
    ).select(
        "export_id", "dataElement_uid", "period", "orgUnit_uid", "categoryOptionCombo_uid", "valueType", "raw_value"
    )


def invalid_periods(rows: DataFrame) -> DataFrame:
    """Period texts that are not exactly ``yyyyMM``, with their row counts."""
    return (
        rows.where(~is_exact_month("period"))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("parsed_month", year_month_label(period_start("period")))
    )


def percentage_out_of_range(typed_rows: DataFrame) -> DataFrame:
    return typed_rows.where(
        (F.col("valueType") == "PERCENTAGE") & ((F.col("typed_value") < 0) | (F.col("typed_value") > 100))
    ).select("export_id", "dataElement_uid", "period", "orgUnit_uid", "raw_value", "typed_value")


def element_value_profile(typed_rows: DataFrame) -> DataFrame:
    """Per element: rows, typed values, zeros, missing values and typed range."""
    tv = F.col("typed_value")
    return typed_rows.groupBy("dataElement_uid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(tv).alias("typed_rows"),
        F.count_if(tv == 0).alias("zero_rows"),
        F.count_if(is_missing("raw_value")).alias("missing_rows"),
        F.min(tv).alias("min_value"),
        F.max(tv).alias("max_value"),
        F.avg(tv).alias("mean_value"),
    )


def data_entry_activity(flagged: DataFrame) -> DataFrame:
    """Per data-entry user (case folded) and month: records, units, late share.

    User names arrive in mixed case for one account, so they are grouped
    by their lower-case form; a NULL user is a group of its own.
    """
    return (
        flagged.withColumns({"user": F.lower("storedBy"), "year_month": year_month_label("period_start")})
        .groupBy("user", "year_month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("orgUnit_uid").alias("units"),
            F.count_if("is_late_reported").alias("late_records"),
        )
        .withColumn("late_percent", percent(F.col("late_records"), F.col("records")))
    )


def district_scorecard(typed_hierarchy: DataFrame, form_rates: DataFrame, outliers: DataFrame, org_units: DataFrame, org_units_rows: int) -> DataFrame:
    """Reports, records, unusable values and outliers per district and month.

    Each source is first counted per district and month, in rows of the same
    layout, so one small aggregate puts them side by side.
    """
    cell = ["district_uid", "year_month"]
    counts = ["expected_reports", "completed_reports", "timely_reports", "records", "missing_records", "unparseable_records", "outliers"]

    def side(df: DataFrame, **own) -> DataFrame:
        grouped = df.groupBy(*cell).agg(*(column.alias(name) for name, column in own.items()))
        return grouped.select(*cell, *(F.col(c) if c in own else F.lit(0).cast("long").alias(c) for c in counts))

    missing = is_missing("raw_value")
    unparseable = F.col("valueType").isin(PARSED_TYPES) & ~missing & F.col("typed_value").isNull()
    rows = typed_hierarchy.withColumn("year_month", year_month_label(period_start("period")))
    districts = org_units.select(F.col("id").alias("orgUnit_uid"), F.try_element_at(F.split("path", "/"), F.lit(4)).alias("district_uid")).distinct()
    sides = (
        side(form_rates, **{c: F.sum(c) for c in counts[:3]})
        .unionByName(side(rows, records=F.count("*"), missing_records=F.count_if(missing), unparseable_records=F.count_if(unparseable)))
        .unionByName(side(outliers.join(broadcast_if_small(districts, org_units_rows), "orgUnit_uid"), outliers=F.count("*")))
    )
    card = sides.where("district_uid is not null and year_month is not null").groupBy(*cell).agg(*(F.sum(c).alias(c) for c in counts))
    usable = F.col("records") - F.col("missing_records") - F.col("unparseable_records")
    return card.withColumns(
        {
            "completeness_percent": percent(F.col("completed_reports"), F.col("expected_reports")),
            "timeliness_percent": percent(F.col("timely_reports"), F.col("expected_reports")),
            "usable_percent": percent(usable, F.col("records")),
        }
    )
