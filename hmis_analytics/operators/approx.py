"""Approximate aggregates: quantile and distinct-count sketches.

Both are mergeable sketches computed with partial aggregation, so they
cost one small buffer per group and task whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# log2 of the number of HLL buckets: relative standard error about 0.8 %.
HLL_LG_K = 14


def lag_quantiles(flagged: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the reporting lag per country."""
    lag = F.col("days_since_period_end")
    return (
        flagged.where(lag.isNotNull())
        .groupBy("country_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(lag, [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        )
        .select("country_name", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def value_quantiles(typed_rows: DataFrame) -> DataFrame:
    """Approximate quartiles of typed values per element."""
    tv = F.col("typed_value")
    return (
        typed_rows.where(tv.isNotNull())
        .groupBy("dataElement_uid")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(tv, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"))
        .select("dataElement_uid", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["q25", "q50", "q75"])])
    )


def reporting_facilities_sketch(fact: DataFrame) -> DataFrame:
    """Approximate distinct reporting units per country and month (HLL sketch)."""
    return (
        fact.where(F.col("year_month").isNotNull())
        .groupBy("country_name", "year_month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("orgUnit_uid", HLL_LG_K)).alias("approx_facilities"))
    )
