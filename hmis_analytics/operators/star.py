"""Star schema: four dimensions and the wide service-delivery fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hmis_analytics.functions import period_end, period_start, quarter_label, year_month_label
from hmis_analytics.operators.joins import bounded
from hmis_analytics.operators.quality import program_bridge

FACT_PARTITIONS = ["health_area", "year_month"]


def dim_org_unit(hierarchy_rows: DataFrame) -> DataFrame:
    """Reporting units as seen in the records, with their geography names."""
    return hierarchy_rows.select(
        "orgUnit_uid", "facility_name", "district_name", "region_name", "country_name", "facility_level"
    ).distinct()


def dim_period(rows: DataFrame) -> DataFrame:
    """Each observed period text with month bounds and calendar labels."""
    start = F.col("period_start")
    return (
        rows.select("period")
        .distinct()
        .withColumn("period_start", period_start("period"))
        .select(
            "period",
            "period_start",
            period_end(start).alias("period_end"),
            F.date_format(start, "yyyy").alias("year"),
            F.date_format(start, "MM").alias("month"),
            year_month_label(start).alias("year_month"),
            quarter_label(start).alias("quarter"),
        )
    )


def dim_program(programs: DataFrame) -> DataFrame:
    """One row per programme row, its element list unchanged."""
    return programs.select(
        F.col("id").alias("program_uid"),
        F.col("healthArea").alias("health_area"),
        F.col("country"),
        F.col("dataElements").alias("expected_dataElements"),
    )


def attach_programs(rows: DataFrame, programs: DataFrame) -> DataFrame:
    """Left join of the programme bridge on (element, country name).

    An element listed by two programmes of one country gives two rows; a row
    without a programme keeps one row with NULL programme columns.
    """
    bridge = bounded(program_bridge(programs).withColumnRenamed("dataElement_uid", "bridge_element"))
    joined = rows.join(
        bridge,
        (rows["dataElement_uid"] == bridge["bridge_element"]) & (rows["country_name"] == bridge["country"]),
        "left",
    )
    return joined.drop("bridge_element").withColumn("year_month", year_month_label("period_start"))
