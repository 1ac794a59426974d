"""The whole job: landed exports to a published warehouse.

Order of work:

1. Side outputs: quarantine (its pass also counts records for the gate)
   and the three unresolved-record sets.
2. The dimensions.
3. Meanwhile the flagged record chain is written once as a Parquet table
   in the session's shared output folder; the fact and every report read
   from it (with column pruning), so the records are scanned and joined
   once.
4. Gates run on the counts; a failed gate raises before the fact or any
   report is published. The contract report is written whatever it says.
5. The fact (partitioned by health area, then month) and the reports.

Every dataset is overwritten, also when empty. The summary lists each
dataset with its row count, counted while it was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hmis_analytics.operators import checks, ingest, quality, reports, series, star
from hmis_analytics.plans.chain import FACT_COLUMNS, RecordChain
from hmis_analytics.session import ensure_checkpoint_dir, new_run_dir
from hmis_analytics.sources.sinks import write_counted, write_partitioned, write_table
from hmis_analytics.sources.tables import ExportTables

SUMMARY_SCHEMA = StructType([StructField("dataset", StringType()), StructField("rows", LongType())])

# Where each dataset is written under the output folder.
LAYOUT = {
    "quarantined_rows": "quarantine/schema_violations",
    "unresolved_elements": "unresolved/data_elements",
    "unresolved_combos": "unresolved/category_option_combos",
    "unresolved_org_units": "unresolved/org_units",
    "facility_completeness": "completeness_by_facility_period",
    "dim_data_element": "dim_data_element",
    "dim_org_unit": "dim_org_unit",
    "dim_period": "dim_period",
    "dim_program": "dim_program",
    "fact_service_delivery": "fact_service_delivery",
    "month_over_month_district": "mom_change_by_indicator_district",
    "rolling_average_monthly": "rolling_3m_avg",
    "reporting_rate": "country_reporting_rate",
    "top_underreporters": "top5_underreporting_facilities_per_health_area",
    "service_volumes": "service_volumes_by_healtharea_quarter",
    "country_completeness": "completeness_by_country_period",
    "element_country_coverage": "dataelement_coverage",
    "low_completeness_countries": "countries_below_80_for_3plus_periods",
    "contract_report": "contract_report",
}


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    max_quarantine_rate: float = 0.10,
    parallel_writes: int = 8,
) -> DataFrame:
    """Build and publish every dataset; returns (dataset, rows) or raises on a failed gate.

    Independent datasets are written by concurrent Spark jobs
    (``parallel_writes`` at a time), so small reports do not wait for each
    other; the cluster's scheduler shares the executors between them.
    """
    out = output_dir.rstrip("/")
    ensure_checkpoint_dir(spark)
    tables = ExportTables(spark, data_dir)
    chain = RecordChain(tables)
    counts: dict[str, int] = {}

    def put(name: str, df: DataFrame) -> None:
        counts[name] = write_counted(df, f"{out}/{LAYOUT[name]}")

    def put_all(pool: ThreadPoolExecutor, builders: dict) -> None:
        # Each report is built inside its own task: building one may run a
        # small action (listing countries), which must not wait on the others.
        for future in [pool.submit(lambda n=name, b=build: put(n, b())) for name, build in builders.items()]:
            future.result()

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        # 1-3. Side outputs and dimensions, while the records are materialised once.
        seen = Observation()
        records = chain.records.observe(
            seen, F.count(F.lit(1)).alias("total"), F.count_if(ingest.missing_key()).alias("bad")
        )
        side = [
            pool.submit(put, name, df)
            for name, df in {
                "quarantined_rows": ingest.quarantined(records),
                "unresolved_elements": chain.unresolved_elements(),
                "unresolved_combos": chain.unresolved_combos(),
                "unresolved_org_units": chain.unresolved_org_units(),
                "dim_data_element": chain.elements,
                "dim_period": star.dim_period(chain.valid),
                "dim_program": star.dim_program(tables.programs),
            }.items()
        ]
        # Staged as Parquet rather than checkpoint(): the reports then read
        # only the columns they use instead of whole rows.
        stage = f"{new_run_dir(spark, 'warehouse-stage')}/flagged_records"
        write_table(chain.flagged_hierarchy, stage)
        base = spark.read.schema(chain.flagged_hierarchy.schema).parquet(stage)
        fact = star.attach_programs(base, tables.programs).select(*FACT_COLUMNS)
        fact_rows = fact.count()
        for future in side:
            future.result()

        # 4. Contract report (never blocks) and gates (block publishing).
        put("contract_report", checks.contract_report(fact))
        gates = checks.quality_gates(
            spark, int(seen.get["bad"]), int(seen.get["total"]), fact_rows, max_quarantine_rate
        )
        write_table(gates, f"{out}/quality_gates")
        checks.enforce(gates)

        # 5. Publish the fact and the reports.
        def put_fact() -> None:
            path = f"{out}/{LAYOUT['fact_service_delivery']}"
            write_partitioned(fact, path, star.FACT_PARTITIONS)
            # Counted from the written files' footers: an observed count would
            # sit before the write's shuffle, in a stage that may be re-run.
            counts["fact_service_delivery"] = spark.read.parquet(path).count()

        fact_write = pool.submit(put_fact)
        completeness = quality.facility_completeness(base, tables.programs)
        by_country = reports.country_completeness(completeness)
        put_all(
            pool,
            {
                "dim_org_unit": lambda: star.dim_org_unit(base),
                "facility_completeness": lambda: completeness,
                "month_over_month_district": lambda: series.month_over_month(fact),
                "rolling_average_monthly": lambda: series.rolling_average(fact),
                "reporting_rate": lambda: reports.reporting_rate(fact),
                "top_underreporters": lambda: reports.top_underreporters(fact),
                "service_volumes": lambda: reports.service_volumes(fact),
                "country_completeness": lambda: by_country,
                "element_country_coverage": lambda: reports.element_country_coverage(fact),
                "low_completeness_countries": lambda: reports.low_completeness_countries(by_country),
            },
        )
        fact_write.result()

    order = [n for n in LAYOUT if n != "contract_report"]
    return spark.createDataFrame([(n, counts[n]) for n in order], SUMMARY_SCHEMA)


__all__ = ["build_warehouse", "LAYOUT"]
