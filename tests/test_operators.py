"""Operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from hmis_analytics.operators import checks, ingest, quality, reports, series, star
from hmis_analytics.operators.ingest import ROW_COLUMNS
from hmis_analytics.sources.tables import DATA_VALUES_SCHEMA, PROGRAMS_SCHEMA


def records(spark, rows):
    """Records with the landed schema; unspecified fields are NULL."""
    names = DATA_VALUES_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, DATA_VALUES_SCHEMA)


def programs(spark, rows):
    names = PROGRAMS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PROGRAMS_SCHEMA)


def test_quarantine_and_valid_rows_split_every_record(spark):
    base = {"export_id": 1, "dataElement": "E", "period": "202401", "orgUnit": "O"}
    rows = [
        {**base, "period": None},
        {**base, "period": ""},
        base,
        base,
        {**base, "categoryOptionCombo": None, "value": None},
    ]
    flat = ingest.flatten_records(records(spark, rows))
    assert ingest.quarantined(flat).count() == 1
    assert ingest.valid_rows(flat).count() == 4


def test_completeness_counts_rows_or_distinct_expected_elements(spark):
    progs = programs(spark, [{"id": "P", "healthArea": "HIV", "country": "K", "dataElements": ["E1", "E2"]}])
    rows = spark.createDataFrame(
        [("U", "Fac", "K", "202401", "E1", 1.0)] * 3 + [("U", "Fac", "K", "202401", "X9", 1.0)],
        "orgUnit_uid string, facility_name string, country_name string, period string, dataElement_uid string, typed_value double",
    )
    loose = quality.facility_completeness(rows, progs).first()
    strict = quality.facility_completeness_strict(rows, progs).first()
    assert (loose["reported_count"], loose["completeness_percent"]) == (4, 200.0)
    assert (strict["reported_count"], strict["reported_set"], strict["completeness_percent"]) == (1, ["E1"], 50.0)


def test_element_in_two_programmes_doubles_fact_rows(spark):
    progs = programs(
        spark,
        [
            {"id": "P1", "healthArea": "HIV", "country": "K", "dataElements": ["E1"]},
            {"id": "P2", "healthArea": "TB", "country": "K", "dataElements": ["E1", None]},
            {"id": "P3", "healthArea": "TB", "country": "Other", "dataElements": None},
        ],
    )
    rows = spark.createDataFrame(
        [("E1", "K", dt.date(2024, 1, 1)), ("E2", "K", dt.date(2024, 1, 1)), ("E1", None, None)],
        "dataElement_uid string, country_name string, period_start date",
    )
    fact = star.attach_programs(rows, progs)
    got = sorted(((r["dataElement_uid"], r["program_uid"], r["year_month"]) for r in fact.collect()), key=str)
    assert got == sorted([("E1", None, None), ("E1", "P1", "2024-01"), ("E1", "P2", "2024-01"), ("E2", None, "2024-01")], key=str)


def monthly_fact(spark, values, key=("E", "D", "U")):
    rows = [
        (key[0], key[1], key[2], f"2024-{m:02d}", v, "K", "HIV") for m, v in enumerate(values, start=1)
    ]
    return spark.createDataFrame(
        rows,
        "dataElement_uid string, district_uid string, orgUnit_uid string, year_month string, typed_value double, "
        "country_name string, health_area string",
    )


def test_month_over_month_uses_calendar_months(spark):
    got = series.month_over_month(monthly_fact(spark, [10.0, 15.0, 0.0, 5.0])).orderBy("year_month").collect()
    assert [r["mom_pct"] for r in got] == [None, 50.0, -100.0, None]
    gap = monthly_fact(spark, [10.0, None, 20.0])
    rows = series.month_over_month(gap).orderBy("year_month").collect()
    assert [(r["year_month"], r["prev_total"]) for r in rows] == [("2024-01", None), ("2024-03", None)]


def test_rolling_average_skips_missing_months(spark):
    got = series.rolling_average(monthly_fact(spark, [3.0, None, 9.0, 6.0])).orderBy("year_month").collect()
    assert [(r["year_month"], r["rolling_3m_avg"]) for r in got] == [("2024-01", 3.0), ("2024-03", 6.0), ("2024-04", 7.5)]


def test_anomaly_needs_history_and_spread(spark):
    flat = series.anomalies(monthly_fact(spark, [10.0] * 7 + [100.0])).collect()
    assert not any(r["is_anomaly"] for r in flat)
    wobbly = series.anomalies(monthly_fact(spark, [10.0, 11.0, 10.0, 11.0, 10.0, 11.0, 100.0])).orderBy("year_month").collect()
    assert [r["is_anomaly"] for r in wobbly] == [False] * 6 + [True]
    assert wobbly[-1]["hist_points"] == 6


def test_top_underreporters_keeps_ties(spark):
    counts = [9, 8, 7, 6, 5, 5, 4]
    rows = [(f"U{i}", "Fac", "HIV", float(t)) for i, c in enumerate(counts) for t in [0.0] * c] + [("U9", "Fac", None, 0.0)]
    fact = spark.createDataFrame(rows, "orgUnit_uid string, facility_name string, health_area string, typed_value double")
    top = reports.top_underreporters(fact).collect()
    assert sorted(r["r"] for r in top if r["health_area"] == "HIV") == [1, 2, 3, 4, 5, 5]
    assert [r["r"] for r in top if r["health_area"] is None] == [1]


def test_low_completeness_threshold(spark):
    rows = [("A", f"20240{m}", 79.9) for m in (1, 3, 5)] + [("B", f"20240{m}", 80.0) for m in (1, 2, 3)] + [(None, "202401", 1.0)] * 1
    df = spark.createDataFrame(rows, "country_name string, period string, avg_completeness_percent double")
    assert [r[0] for r in reports.low_completeness_countries(df).collect()] == ["A"]


def test_enforce_fails_on_unknown_verdicts(spark):
    import pytest

    df = spark.createDataFrame([("A",)], "dataElement_uid string")
    with pytest.raises(checks.GateFailure):
        checks.enforce(checks.contract_report(df), "contract check")


def test_quality_gates(spark):
    def passed(q, total, fact_rows):
        return [r["passed"] for r in checks.quality_gates(spark, q, total, fact_rows).orderBy("gate").collect()]

    assert passed(10, 100, 5) == [True, True]
    assert passed(11, 100, 5) == [True, False]
    assert passed(0, 0, 0) == [False, True]


def test_contract_report_counts_nulls_and_absent_columns(spark):
    df = spark.createDataFrame([("A", None, 1.0)], "dataElement_uid string, dataElement_name string, typed_value double")
    rep = {(r["check"], r["column"]): (r["violations"], r["passed"]) for r in checks.contract_report(df).collect()}
    assert rep[("present", "dataElement_uid")] == (0, True)
    assert rep[("present", "facility_uid")] == (1, False)
    assert rep[("not_null", "dataElement_name")] == (1, False)
    assert rep[("not_null", "facility_uid")] == (None, None)


def current_input(spark):
    key = {"export_id": 5, "dataElement": "E", "period": "202401", "orgUnit": "O", "attributeOptionCombo": "A"}
    rows = [
        {**key, "categoryOptionCombo": "C1", "value": "1", "lastUpdated": "2024-02-01T00:00:00.000"},
        {**key, "categoryOptionCombo": "C1", "value": "2", "lastUpdated": "2024-02-03T00:00:00.000", "export_id": 7},
        {**key, "categoryOptionCombo": "C1", "value": "9", "lastUpdated": "not recorded"},
        {**key, "categoryOptionCombo": "C1", "value": "3", "lastUpdated": "2024-02-03 00:00:00", "export_id": 6},
        {**key, "categoryOptionCombo": "C1", "value": "3", "lastUpdated": "2024-02-03 00:00:00", "export_id": 8},
        {**key, "value": None, "lastUpdated": "2024-02-05T00:00:00.000"},
        {**key, "value": "4", "lastUpdated": "2024-02-05T00:00:00.000"},
        {**key, "value": "4", "lastUpdated": "2024-02-05T00:00:00.000"},
    ]
    return ingest.valid_rows(ingest.flatten_records(records(spark, rows)))
