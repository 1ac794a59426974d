"""Figures for publication, with small counts hidden so that no single client can be recognised.

A hidden district could still be worked out as its country's total less the
other districts. So further districts are hidden until at least two are, and
until their sum no longer tells that each of them is 1; if there are not
enough districts, the country's total is hidden as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hmis_analytics.operators.hierarchy import PATH_ITEMS, path_item
from hmis_analytics.operators.joins import bounded, broadcast_if_small

#: Totals above 0 and below this are hidden.
LEAST_SHOWN = 5


def public_release(
    totals: DataFrame, additive_elements: DataFrame, org_units: DataFrame, org_units_rows: int, least_shown: int = LEAST_SHOWN
) -> DataFrame:
    """Published total per district, element and month, and per country with a NULL district.

    ``totals`` has one decimal ``total`` per unit, element and month. A hidden
    total is NULL. Districts are hidden from the smallest positive total
    upwards, so the hidden ones are the first few in that order.
    """
    units = org_units.select(
        F.col("id").alias("orgUnit_uid"), *[path_item("path", PATH_ITEMS[c]).alias(c) for c in ("country_uid", "district_uid")]
    )
    group = ["country_uid", "dataElement_uid", "year_month"]
    districts = (
        totals.join(bounded(additive_elements), "dataElement_uid", "left_semi")
        .join(broadcast_if_small(units.where("district_uid is not null").distinct(), org_units_rows), "orgUnit_uid")
        .groupBy(*group, "district_uid")
        .agg(F.sum("total").alias("total"))
    )
    small = (F.col("total") > 0) & (F.col("total") < least_shown)
    # A window holds one country's districts for one element and month.
    same = Window.partitionBy(*group)
    upwards = same.orderBy(F.col("total") <= 0, "total", "district_uid").rowsBetween(Window.unboundedPreceding, 0)
    ranked = districts.withColumns(
        {"place": F.count("*").over(upwards), "upto": F.sum("total").over(upwards), "n_small": F.count_if(small).over(same)}
    )
    safe = (F.col("total") > 0) & (F.col("place") >= F.greatest("n_small", F.lit(2))) & (F.col("upto") > F.col("place"))
    ranked = ranked.withColumn("last_hidden", F.min(F.when(safe, F.col("place"))).over(same))
    hidden = (F.col("n_small") > 0) & (F.col("total") > 0) & (F.col("place") <= F.coalesce("last_hidden", "place"))
    countries = ranked.groupBy(*group).agg(
        F.sum("total").alias("total"), F.first((F.col("n_small") > 0) & F.col("last_hidden").isNull()).alias("open")
    )
    shown = [
        ranked.select("country_uid", "district_uid", *group[1:], F.when(~hidden, F.col("total")).alias("total")),
        countries.select(
            "country_uid", F.lit(None).cast("string").alias("district_uid"), *group[1:], F.when(~F.col("open") & ~small, F.col("total")).alias("total")
        ),
    ]
    return shown[0].unionAll(shown[1]).select(
        "country_uid", "district_uid", *group[1:], F.col("total").cast("double").alias("published_total")
    )
