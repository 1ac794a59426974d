"""Reports over the fact and over facility completeness.

Every report is a grouped aggregate (partial aggregation before the
shuffle) or a window over an already-aggregated, bounded table. NULL keys
form groups of their own throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hmis_analytics.functions import mean_of_tenths, percent, quarter_label, year_month_label
from hmis_analytics.operators.joins import bounded, broadcast_if_small
from hmis_analytics.operators.metadata import element_entries
from hmis_analytics.session import ensure_checkpoint_dir

def _tv():
    return F.col("typed_value")


def _volume(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.withColumn("quarter", quarter_label("period_start"))
        .groupBy(*keys)
        .agg(F.round(F.sum(_tv()), 2).alias("total_service_volume"))
    )


def service_volumes(fact: DataFrame) -> DataFrame:
    """Sum of typed values per health area and quarter, rounded to 2 places."""
    return _volume(fact, ["health_area", "quarter"])


def service_volumes_by_country(fact: DataFrame) -> DataFrame:
    return _volume(fact, ["country_name", "health_area", "quarter"])


def additive_elements(metadata_exports: DataFrame) -> DataFrame:
    """Element UIDs with an entry of aggregation type SUM in the latest snapshot."""
    return (
        element_entries(metadata_exports)
        .where(F.col("aggregationType") == "SUM")
        .select(F.col("id").alias("dataElement_uid"))
        .distinct()
    )


def service_volumes_additive(fact: DataFrame, metadata_exports: DataFrame) -> DataFrame:
    """Service volume over additive (SUM) elements only."""
    additive = bounded(additive_elements(metadata_exports))
    return service_volumes(fact.join(additive, "dataElement_uid", "left_semi"))


ZERO_KEYS = ["health_area", "orgUnit_uid", "facility_name"]


def zero_counts(fact: DataFrame) -> DataFrame:
    """Fact rows whose typed value is 0, per health area and reporting unit."""
    return fact.groupBy(*ZERO_KEYS).agg(F.count_if(_tv() == 0).alias("zero_periods"))


def zero_periods_distinct(fact: DataFrame) -> DataFrame:
    """Distinct periods with a zero value, per health area and reporting unit."""
    return fact.groupBy(*ZERO_KEYS).agg(
        F.count_distinct(F.when(_tv() == 0, F.col("period"))).alias("zero_periods")
    )


def top_by_rank(df: DataFrame, group: str, score: str, k: int) -> DataFrame:
    """Rows whose rank within ``group`` by ``score`` (highest first) is at most ``k``.

    The rank is 1 + the number of rows of the group with a higher score, so
    ties share a rank and leave gaps. It is computed on the distinct scores
    of each group, never on the group's rows: at most ``k`` scores per group
    can qualify, and that small table is joined back.
    """
    scores = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(F.col(score).desc())
    ranked = scores.select(
        group,
        score,
        (F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int")
        .alias("r"),
    ).where(F.col("r") <= k)
    cond = df[group].eqNullSafe(ranked[group]) & (df[score] == ranked[score])
    return df.join(F.broadcast(ranked), cond, "inner").select(df["*"], ranked["r"])


def top_underreporters(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per health area, the units with the most zero values, ties included."""
    return top_by_rank(zero_counts(fact), "health_area", "zero_periods", k)


def _rate(reported: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    return reported.join(expected, reported[key] == expected["_key"], "left").select(
        reported[key],
        "period",
        "reported_facilities",
        "expected_facilities",
        percent(F.col("reported_facilities"), F.col("expected_facilities")).alias("reporting_rate_percent"),
    )


def reporting_rate_by(fact: DataFrame, key: str) -> DataFrame:
    """Units reporting per (``key``, period) against level-4 units ever seen per ``key``."""
    reported = fact.groupBy(key, "period").agg(F.count_distinct("orgUnit_uid").alias("reported_facilities"))
    expected = (
        fact.where(F.col("facility_level") == 4)
        .groupBy(F.col(key).alias("_key"))
        .agg(F.count_distinct("orgUnit_uid").alias("expected_facilities"))
    )
    return _rate(reported, expected, key)


def reporting_rate(fact: DataFrame) -> DataFrame:
    return reporting_rate_by(fact, "country_name")


def district_reporting_rate(fact: DataFrame) -> DataFrame:
    return reporting_rate_by(fact, "district_uid")


def element_reporting_rate(fact: DataFrame) -> DataFrame:
    """Per country, element and period: units with a typed value against the country's facilities.

    The expected count is the same as in :func:`reporting_rate` (level-4 units
    seen in the country), so the rates of one country share a denominator.
    """
    reported = (
        fact.where(_tv().isNotNull())
        .groupBy("country_name", "dataElement_uid", "period")
        .agg(F.count_distinct("orgUnit_uid").alias("reporting_units"))
    )
    expected = (
        fact.where(F.col("facility_level") == 4)
        .groupBy(F.col("country_name").alias("_key"))
        .agg(F.count_distinct("orgUnit_uid").alias("expected_facilities"))
    )
    return reported.join(expected, reported["country_name"] == expected["_key"], "left").select(
        "country_name",
        "dataElement_uid",
        "period",
        "reporting_units",
        "expected_facilities",
        percent(F.col("reporting_units"), F.col("expected_facilities")).alias("element_rate_percent"),
    )


def reporting_rate_from_tree(fact: DataFrame, org_units: DataFrame, org_units_rows: int) -> DataFrame:
    """Reporting rate with expected facilities taken from the organisation tree."""
    countries = org_units.where(F.col("level") == 1).select(
        F.col("id").alias("country_id"), F.col("name").alias("_key")
    ).distinct()
    facilities = org_units.where(F.col("level") == 4).select(
        "id", F.try_element_at(F.split("path", "/"), F.lit(2)).alias("country_id")
    ).distinct()
    expected = (
        facilities.join(broadcast_if_small(countries, org_units_rows), "country_id")
        .groupBy("_key")
        .agg(F.count_distinct("id").alias("expected_facilities"))
    )
    reported = (
        fact.where(F.col("orgUnit_level") == 4)
        .groupBy("country_name", "period")
        .agg(F.count_distinct("orgUnit_uid").alias("reported_facilities"))
    )
    return _rate(reported, expected, "country_name")


def country_completeness(completeness: DataFrame) -> DataFrame:
    """Unweighted mean of facility completeness per country and period."""
    return completeness.groupBy("country_name", "period").agg(
        mean_of_tenths(F.col("completeness_percent")).alias("avg_completeness_percent")
    )


def low_completeness_countries(by_country: DataFrame, below: float = 80.0, min_periods: int = 3) -> DataFrame:
    """Countries below ``below`` percent in at least ``min_periods`` periods."""
    return (
        by_country.groupBy("country_name")
        .agg(F.count_if(F.col("avg_completeness_percent") < below).alias("_low"))
        .where(F.col("_low") >= min_periods)
        .select("country_name")
    )


def country_completeness_rank(by_country: DataFrame) -> DataFrame:
    """Rank of each country's mean completeness within its period (ties share)."""
    rows = by_country.where(F.col("country_name").isNotNull() & F.col("avg_completeness_percent").isNotNull())
    w = Window.partitionBy("period").orderBy(F.col("avg_completeness_percent").desc())
    return rows.select(
        "country_name", "period", "avg_completeness_percent", F.rank().over(w).cast("int").alias("rank")
    )


UNRESOLVED_COUNTRY = "unresolved"


def _countries_by_element(fact: DataFrame) -> DataFrame:
    """The distinct countries of each element: at most the level-1 units of the tree."""
    country = F.coalesce("country_name", F.lit(UNRESOLVED_COUNTRY)).alias("country")
    return fact.select("dataElement_uid", country).groupBy("dataElement_uid").agg(F.collect_set("country").alias("own"))


def coverage_matrix(fact: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """One row per element, one 0/1 column per country (NULL country as ``unresolved``).

    Without a country list the distinct countries are listed first; they are
    the level-1 units of the tree, a short list. Columns are named after the
    countries but never looked up by name, so any name will do.
    """
    held = _countries_by_element(fact)
    if countries is None:
        countries = sorted(r[0] for r in held.select(F.explode("own")).distinct().collect())
    return held.select(
        "dataElement_uid", *(F.array_contains("own", F.lit(c)).cast("int").alias(c) for c in countries)
    )


def element_country_coverage(fact: DataFrame) -> DataFrame:
    """The coverage matrix in long form: (element, country, covered)."""
    ensure_checkpoint_dir(fact.sparkSession)
    held = _countries_by_element(fact).checkpoint()  # short, and read twice
    countries = held.select(F.explode("own").alias("country")).agg(F.collect_set("country")).scalar()
    return (
        held.select("dataElement_uid", "own", F.explode(countries).alias("country"))
        .select("dataElement_uid", "country", F.array_contains("own", F.col("country")).cast("int").alias("covered"))
    )


def completeness_rollup(completeness: DataFrame, org_units: DataFrame, org_units_rows: int) -> DataFrame:
    """Mean completeness per period by district, region and country.

    Region and district come from the reporting unit's own path; one
    aggregate with three grouping sets computes all levels.
    """
    names = broadcast_if_small(org_units.select("id", "name").distinct(), org_units_rows)
    units = org_units.select(
        F.col("id").alias("orgUnit_uid"),
        F.try_element_at(F.split("path", "/"), F.lit(3)).alias("region_id"),
        F.try_element_at(F.split("path", "/"), F.lit(4)).alias("district_id"),
    ).distinct()
    units = units.join(
        names.select(F.col("id").alias("region_id"), F.col("name").alias("region_name")), "region_id", "left"
    ).join(names.select(F.col("id").alias("district_id"), F.col("name").alias("district_name")), "district_id", "left")
    rows = completeness.join(
        broadcast_if_small(units.select("orgUnit_uid", "region_name", "district_name"), org_units_rows),
        "orgUnit_uid",
        "left",
    )
    agg = rows.groupingSets(
        [
            ["period", "country_name", "region_name", "district_name"],
            ["period", "country_name", "region_name"],
            ["period", "country_name"],
        ],
        "period",
        "country_name",
        "region_name",
        "district_name",
    ).agg(
        F.count(F.lit(1)).alias("units"),
        mean_of_tenths(F.col("completeness_percent")).alias("avg_completeness_percent"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "district").when(F.col("_gid") == 1, "region").otherwise("country")
    return agg.select(
        level.alias("level"),
        "country_name",
        "region_name",
        "district_name",
        "period",
        "units",
        "avg_completeness_percent",
    )


def late_reporting_share(flagged: DataFrame) -> DataFrame:
    """Share of records more than 60 days late per country and month."""
    return (
        flagged.withColumn("year_month", year_month_label("period_start"))
        .groupBy("country_name", "year_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_late_reported").alias("late_rows"))
        .withColumn("late_percent", percent(F.col("late_rows"), F.col("rows")))
    )
