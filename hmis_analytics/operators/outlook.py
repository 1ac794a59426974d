"""What volumes will be: months that still fill up, and months to come."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hmis_analytics.functions import exact
from hmis_analytics.functions.calendar import label_of_month_index, month_index_of_label
from hmis_analytics.session import ensure_checkpoint_dir

SERIES = ["country_name", "dataElement_uid"]


def expected_final_volumes(history: DataFrame) -> DataFrame:
    """Each month's volume as known now, and where it should end once late reports are in.

    ``history`` is a restatement history: a volume per health area, month and
    month of knowledge. What all earlier months of a health area gained from
    one age to the next is applied to every month that has yet to reach that
    age. Months after the latest month of knowledge are left out.
    """
    ensure_checkpoint_dir(history.sparkSession)
    history = history.checkpoint()
    latest = history.agg(F.max(month_index_of_label("known_month"))).scalar()
    step = F.struct(month_index_of_label("known_month").alias("k"), F.coalesce(exact(F.col("total_service_volume")), F.lit(0)).alias("v"))
    month = month_index_of_label("year_month")
    held = (
        history.where("year_month is not null")
        .groupBy("health_area", "year_month")
        .agg(F.collect_list(step).alias("steps"))
        .withColumn("age", latest - month)
        .where("age >= 0")
    )

    def figure(age):
        return F.coalesce(F.array_max(F.filter("steps", lambda s: s["k"] <= month + age))["v"], F.lit(0))

    cells = held.select("health_area", "year_month", "age", F.transform(F.sequence(F.lit(0), "age"), figure).alias("figures"))
    gains = cells.where("age > 0").select(
        "health_area",
        F.inline(
            F.transform(
                F.sequence(F.lit(1), "age"),
                lambda a: F.struct((a - 1).alias("a"), F.get("figures", a - 1).alias("before"), F.get("figures", a).alias("after")),
            )
        ),
    )
    ratio = F.sum("after").cast("double") / F.nullif(F.sum("before"), F.lit(0)).cast("double")
    growth = gains.groupBy("health_area", "a").agg(F.coalesce(ratio, F.lit(1.0)).alias("g"))
    growths = growth.groupBy(F.col("health_area").alias("area")).agg(F.array_sort(F.collect_list(F.struct("a", "g"))).alias("growths"))
    ahead = F.aggregate(F.filter("growths", lambda x: x["a"] >= F.col("age")), F.lit(1.0), lambda product, x: product * x["g"])
    known = F.element_at("figures", -1).cast("double")
    return cells.join(growths, F.col("health_area").eqNullSafe(F.col("area")), "left").select(
        "health_area",
        "year_month",
        known.alias("known_volume"),
        (known * F.coalesce(ahead, F.lit(1.0))).alias("expected_final_volume"),
    )


def volume_forecast(volumes: DataFrame, least_history: int = 12, months_ahead: int = 3) -> DataFrame:
    """Forecast of each month with enough history, and of the months after a series' last.

    ``volumes`` has a ``filled_total`` per country, element and month. Four
    simple forecasts compete: the last value, the mean of the last three and
    of the last twelve, and the value a year ago. Each month takes the one
    that was closest over the twelve months before it, so no forecast sees
    its own month or a later one.
    """
    known = volumes.select(
        *SERIES, month_index_of_label("year_month").alias("month"), exact(F.col("filled_total")).alias("total"), F.col("filled_total").alias("actual")
    )
    ends = known.groupBy(*SERIES).agg(F.max("month").alias("last"), F.count("*").alias("n")).where(F.col("n") >= least_history)
    coming = ends.select(
        *SERIES,
        F.explode(F.sequence(F.col("last") + 1, F.col("last") + months_ahead)).alias("month"),
        F.lit(None).cast(known.schema["total"].dataType).alias("total"),
        F.lit(None).cast("double").alias("actual"),
    )
    # A window holds one series: at most one row a month.
    by_month = Window.partitionBy(*SERIES).orderBy("month")
    past, year = by_month.rowsBetween(Window.unboundedPreceding, -1), by_month.rowsBetween(-12, -1)
    last = F.last("total", ignorenulls=True).over(past)
    guesses = {
        "last_value": last,
        "quarter_mean": F.avg("total").over(by_month.rowsBetween(-3, -1)),
        "year_mean": F.avg("total").over(year),
        "year_ago": F.coalesce(F.max("total").over(by_month.rangeBetween(-12, -12)), last),
    }
    rows = known.unionAll(coming).withColumns({k: v.cast("decimal(38,10)") for k, v in guesses.items()})
    rows = rows.withColumn("earlier", F.count("actual").over(past))
    missed = {f"{k}_missed": F.sum(F.abs(F.col(k) - F.col("total")).cast("double")).over(year) for k in guesses}
    rows = rows.withColumns(missed).where(F.col("earlier") >= least_history)
    least = F.least(*missed)
    chosen = reduce(lambda rest, k: F.when(F.col(f"{k}_missed") == least, F.col(k)).otherwise(rest), reversed(list(guesses)), F.col("last_value"))
    return rows.select(*SERIES, label_of_month_index("month").alias("year_month"), "actual", chosen.cast("double").alias("forecast"))
