"""Physical plans, restarts, incremental loads and approximate aggregates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hmis_analytics import jobs
from hmis_analytics.operators import approx, ingest
from hmis_analytics.plans.chain import RecordChain
from hmis_analytics.plans.resumable import committed_rows, resumable_ingest
from hmis_analytics.plans.warehouse import build_warehouse
from hmis_analytics.sources.tables import ExportTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bag(df):
    return sorted(df.collect(), key=str)


def test_fact_plan_broadcasts_lookups_and_stays_in_the_jvm(spark, small_dir):
    plan = plan_text(RecordChain(ExportTables(spark, small_dir)).fact)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_input_partitioning(spark, small_dir):
    a = jobs.facility_completeness(spark, small_dir)
    tables = ExportTables(spark, small_dir)
    chain = RecordChain(tables, valid=RecordChain(tables).valid.repartition(7, "period"))
    from hmis_analytics.operators import quality

    b = quality.facility_completeness(chain.typed_hierarchy, tables.programs)
    assert bag(a) == bag(b)


def test_resumable_ingest_survives_stops(spark, small_dir, scratch):
    tables = ExportTables(spark, small_dir)
    target = f"{scratch}/resumable"
    finished = False
    runs = 0
    while not finished:
        finished = resumable_ingest(spark, tables.data_values, tables.value_exports, target, docs_per_batch=5, max_batches=2)
        runs += 1
    assert runs > 2
    assert bag(committed_rows(spark, target, "valid")) == bag(jobs.ingest_exports(spark, small_dir))
    assert bag(committed_rows(spark, target, "quarantine")) == bag(RecordChain(tables).quarantine)
    again = resumable_ingest(spark, tables.data_values, tables.value_exports, target)
    assert again and committed_rows(spark, target, "valid").count() == jobs.ingest_exports(spark, small_dir).count()


def test_warehouse_summary_matches_jobs(spark, small_dir, scratch):
    summary = dict(build_warehouse(spark, small_dir, f"{scratch}/wh").collect())
    for name in ["quarantined_rows", "facility_completeness", "service_volumes", "top_underreporters", "element_country_coverage"]:
        assert summary[name] == getattr(jobs, name)(spark, small_dir).count(), name
    assert summary["fact_service_delivery"] == RecordChain(ExportTables(spark, small_dir)).fact.count()


def within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_approximate_quantiles_are_within_rank_error(spark, small_dir):
    tables = ExportTables(spark, small_dir)
    typed = RecordChain(tables).typed
    exact = {}
    for r in typed.where(F.col("typed_value").isNotNull()).select("dataElement_uid", "typed_value").collect():
        exact.setdefault(r[0], []).append(r[1])
    for row in approx.value_quantiles(typed).collect():
        vals = exact[row["dataElement_uid"]]
        assert row["n"] == len(vals)
        for q, c in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert within_rank(vals, q, row[c])


def test_approximate_distinct_facilities(spark, small_dir):
    fact = RecordChain(ExportTables(spark, small_dir)).fact
    exact = fact.where(F.col("year_month").isNotNull()).groupBy("country_name", "year_month").agg(
        F.count_distinct("orgUnit_uid").alias("exact")
    )
    got = approx.reporting_facilities_sketch(fact)
    cond = got["country_name"].eqNullSafe(exact["country_name"]) & (got["year_month"] == exact["year_month"])
    for r in got.join(exact, cond).select("approx_facilities", "exact").collect():
        if r["exact"] < 100:
            assert r["approx_facilities"] == r["exact"]
        else:
            assert abs(r["approx_facilities"] - r["exact"]) <= 0.05 * r["exact"]


def test_no_job_plan_leaves_the_jvm_or_pairs_all_rows(spark, small_dir, monkeypatch):
    written = []
    write = jobs.write_table
    monkeypatch.setattr(jobs, "write_table", lambda df, path: (written.append(plan_text(df)), write(df, path)))
    skip = {"build_warehouse", "resumable_ingest", "incremental_load", "upsert_updates", "quality_gates", "fact_round_trip",
            "fact_service_delivery", "contract_report", "ancestors_from_parents", "ingest_exports", "quarantined_rows",
            "unresolved_elements", "unresolved_combos", "unresolved_org_units"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(jobs, n).__module__ == jobs.__name__ and n not in skip]
    for name in names:
        # What a job writes counts as well as what it returns.
        written.clear()
        plan = plan_text(getattr(jobs, name)(spark, small_dir)) + "".join(written)
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in plan, (name, bad)


def test_approximate_lag_quantiles(spark, small_dir):
    from hmis_analytics.operators import quality

    flagged = quality.with_reporting_lag(RecordChain(ExportTables(spark, small_dir)).hierarchy)
    exact = {}
    for r in flagged.where(F.col("days_since_period_end").isNotNull()).select("country_name", "days_since_period_end").collect():
        exact.setdefault(r[0], []).append(r[1])
    for row in approx.lag_quantiles(flagged).collect():
        vals = exact[row["country_name"]]
        assert row["n"] == len(vals)
        assert within_rank(vals, 0.5, row["p50"]) and within_rank(vals, 0.9, row["p90"])


def test_resumable_ingest_takes_documents_that_land_after_a_finished_run(spark, small_dir, scratch):
    tables = ExportTables(spark, small_dir)
    records, exports = tables.data_values, tables.value_exports
    early = F.coalesce(F.col("export_id") % 2 == 0, F.lit(True))
    target = f"{scratch}/resumable"
    assert resumable_ingest(spark, records.where(early), exports.where(early), target)
    assert resumable_ingest(spark, records, exports, target)
    batches = spark.read.parquet(f"{target}/documents").select("batch").distinct().count()
    assert resumable_ingest(spark, records, exports, target)
    assert spark.read.parquet(f"{target}/documents").select("batch").distinct().count() == batches
    rows = ingest.flatten_records(records)
    for table, expected in [("valid", ingest.valid_rows(rows)), ("quarantine", ingest.quarantined(rows))]:
        found = committed_rows(spark, target, table)
        assert found.count() == expected.count()
        assert found.exceptAll(expected.select(*found.columns)).isEmpty()
