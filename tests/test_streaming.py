"""Streaming jobs over a landing folder that the test fills in waves.

The records are made up for the test. A second wave lands after the first
run has finished, so the second run restarts from the checkpoint; the last
wave is a late document for an earlier month.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hmis_analytics.operators import ingest
from hmis_analytics.session import settings
from hmis_analytics.sources.tables import (
    DATA_VALUES_SCHEMA,
    METADATA_EXPORTS_SCHEMA,
    ORG_UNITS_SCHEMA,
    PROGRAMS_SCHEMA,
    VALUE_EXPORTS_SCHEMA,
)
from hmis_analytics.streaming import landing


def rec(export_id, element, period, unit, value, updated):
    return (export_id, element, period, unit, "C1", "A1", value, "user", None, updated, None, "false")


WAVES = [
    [rec(1, "E1", "202401", "F1", "5", "2024-02-01T00:00:00.000"), rec(1, None, "202401", "F1", "5", None)],
    [rec(2, "E1", "202402", "F1", "7", "2024-05-15T00:00:00.000"), rec(2, "E2", "202402", "F2", "1", "2024-03-01T00:00:00.000")],
    [rec(3, "E2", "202401", "F1", "3", "2024-06-30T00:00:00.000")],
]


def land(spark, rows, landing_dir):
    spark.createDataFrame(rows, DATA_VALUES_SCHEMA).coalesce(1).write.mode("append").parquet(landing_dir)


def tables(spark, root):
    meta = [(1, "2024-01-01", "1", [("E1", "Visits", None, None, "INTEGER_ZERO_OR_POSITIVE", None, "SUM", None, None, None, None, None),
                                   ("E2", "Tests", None, None, "INTEGER_ZERO_OR_POSITIVE", None, "SUM", None, None, None, None, None)],
             [("C1", "default", None, None)])]
    orgs = [("K1", "Country", None, None, 1, "/K1", None, None, None, None),
            ("F1", "Clinic", None, None, 4, "/K1/R1/D1/F1", ("D1", "District"), None, None, None),
            ("F2", "Post", None, None, 4, "/K1/R1/D1/F2", ("D1", "District"), None, None, None)]
    progs = [("P1", "HIV", None, "HIV", "Country", "Monthly", ["E1", "E2"], None, None)]
    spark.createDataFrame(meta, METADATA_EXPORTS_SCHEMA).write.parquet(f"{root}/metadata_exports.parquet")
    spark.createDataFrame(orgs, ORG_UNITS_SCHEMA).write.parquet(f"{root}/org_units.parquet")
    spark.createDataFrame(progs, PROGRAMS_SCHEMA).write.parquet(f"{root}/programs.parquet")
    spark.createDataFrame([], VALUE_EXPORTS_SCHEMA).write.parquet(f"{root}/value_exports.parquet")
    for name in ["data_values", "value_updates"]:
        spark.createDataFrame([], DATA_VALUES_SCHEMA).write.parquet(f"{root}/{name}.parquet")


def test_streams_restart_and_update_earlier_months(spark, scratch):
    tables(spark, scratch)
    src = f"{scratch}/landing"
    for i, wave in enumerate(WAVES):
        land(spark, wave, src)
        landing.valid_rows_stream(spark, src, f"{scratch}/valid")
        landing.late_reports_stream(spark, scratch, src, f"{scratch}/late")
        landing.facility_completeness_stream(spark, scratch, src, f"{scratch}/complete")

    everything = spark.createDataFrame([r for w in WAVES for r in w], DATA_VALUES_SCHEMA)
    flat = ingest.flatten_records(everything)
    assert sorted(landing.appended_rows(spark, f"{scratch}/valid").collect(), key=str) == sorted(ingest.valid_rows(flat).collect(), key=str)
    assert landing.appended_rows(spark, f"{scratch}/valid", "quarantine").count() == 1

    late = {(r["year_month"]): (r["rows"], r["late_rows"]) for r in landing.current_late_reports(spark, f"{scratch}/late").collect()}
    assert late == {"2024-01": (2, 1), "2024-02": (2, 1)}

    comp = {(r["orgUnit_uid"], r["period"]): (r["reported_count"], r["reported_set"], r["completeness_percent"])
            for r in landing.current_facility_completeness(spark, f"{scratch}/complete").collect()}
    assert comp == {("F1", "202401"): (2, ["E1", "E2"], 100.0), ("F1", "202402"): (1, ["E1"], 50.0), ("F2", "202402"): (1, ["E2"], 50.0)}


def test_replayed_batch_does_not_double(spark, scratch):
    src = f"{scratch}/landing"
    land(spark, WAVES[0], src)
    landing.valid_rows_stream(spark, src, f"{scratch}/valid")
    landing.valid_rows_stream(spark, src, f"{scratch}/valid")
    assert landing.appended_rows(spark, f"{scratch}/valid").where(F.col("export_id") == 1).count() == 1


def test_all_landed_files_make_one_batch_without_a_limit(spark, scratch):
    src = f"{scratch}/landing"
    for wave in WAVES * 3:
        land(spark, wave, src)
    landing.valid_rows_stream(spark, src, f"{scratch}/valid", files_per_batch=None)
    assert os.listdir(f"{scratch}/valid/valid") == ["batch_id=0"]
    assert landing.appended_rows(spark, f"{scratch}/valid").count() == 12


def test_lookups_are_worked_out_once_for_all_batches(spark, scratch):
    tables(spark, scratch)
    src = f"{scratch}/landing"
    for wave in WAVES:
        land(spark, wave, src)
    landing.late_reports_stream(spark, scratch, src, f"{scratch}/late", files_per_batch=1)
    assert len([d for d in os.listdir(f"{scratch}/late/updates") if d.startswith("batch_id=")]) == len(WAVES)
    assert len(os.listdir(f"{scratch}/late/lookups")) == 1


def test_state_parts_follow_the_cores(spark, scratch):
    tables(spark, scratch)
    src = f"{scratch}/landing"
    with settings(spark, {landing.PARTITIONS_CONF: 50}):
        for wave in WAVES[:2]:
            land(spark, wave, src)
            landing.facility_completeness_stream(spark, scratch, src, f"{scratch}/complete")
        assert spark.conf.get(landing.PARTITIONS_CONF) == "50"
    parts = [d for d in os.listdir(f"{scratch}/complete/checkpoint/state/0") if d.isdigit()]
    assert len(parts) == min(50, landing.STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    assert landing.current_facility_completeness(spark, f"{scratch}/complete").count() == 3
