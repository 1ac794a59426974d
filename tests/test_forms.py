"""Reporting forms: hand-written reports, completions and assignments."""

from __future__ import annotations

import pytest

from hmis_analytics import jobs
from tests.landed import export, land, record, rows_of, tree


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Form S (elements a and b, 10 days) and form T (element b, no deadline) of two facilities; F3 is assigned nothing."""
    forms = [
        {"id": "S", "name": "Summary", "program": "P", "timelyDays": 10, "dataElements": ["a", "b"]},
        {"id": "T", "name": "Supplement", "program": "P", "dataElements": ["b", None]},
    ]
    return land(
        spark,
        str(tmp_path_factory.mktemp("forms") / "in"),
        org_units=tree("F1", "F2", "F3"),
        data_sets=[*forms, forms[0]],
        data_set_units=[
            {"orgUnit": u, "dataSet": s} for u, s in [("F1", "S"), ("F1", "S"), ("F1", "T"), ("F2", "S"), ("Fx", "S"), ("F2", None), ("F2", "gone")]
        ],
        value_exports=[export(1, "2024-02-10T23:00:00"), export(2, "2024-02-11T01:00:00"), export(3, "2024-03-30T00:00:00")],
        data_values=[
            record(2, "a", "F1", "202401", "5"),
            record(1, "b", "F1", "202401", "7"),
            record(2, "a", "F2", "202401", "1"),
            record(3, "a", "F2", "20240215", " "),
            record(9, "a", "F2", "202403", "1"),
            record(1, "a", "F3", "202401", "1"),
        ],
        data_set_completions=[
            {"completion_id": i, "dataSet": s, "orgUnit": u, "period": p, "date": d}
            for i, (s, u, p, d) in enumerate(
                [
                    ("S", "F1", "202401", "2024-02-12T00:00:00"),
                    ("S", "F1", "202401", "2024-02-10 09:00:00"),
                    ("S", "F2", "202402", "no date"),
                    ("S", "F3", "202401", "2024-02-01T00:00:00"),
                    ("T", "F1", "202402", "2024-03-01T00:00:00"),
                    (None, "F1", "202401", "2024-03-01T00:00:00"),
                    ("S", "F1", "2024W1", "2024-03-01T00:00:00"),
                ]
            )
        ],
    )


def test_first_arrival_decides_whether_a_month_was_timely(spark, landed):
    found = rows_of(jobs.reporting_timeliness(spark, landed), "dataSet_uid", "program_uid", "year_month", "facility_months", "timely", "timely_percent")
    # F1's first record came on the tenth day, F2's on the eleventh; March has no known arrival, T no deadline.
    assert found == {("S", "P", "2024-01", 2, 1, 50.0), ("S", "P", "2024-02", 1, 0, 0.0)}


def test_both_kinds_of_mismatch(spark, landed):
    found = rows_of(jobs.completion_mismatches(spark, landed), "dataSet_uid", "orgUnit_uid", "year_month", "problem")
    assert found == {
        ("T", "F1", "2024-01", "not_completed"),
        ("S", "F2", "2024-01", "not_completed"),
        ("S", "F2", "2024-03", "not_completed"),
        ("S", "F2", "2024-02", "no_values"),  # its only value is blank
        ("T", "F1", "2024-02", "no_values"),
    }


def test_rates_count_assigned_units_only(spark, landed):
    found = rows_of(
        jobs.data_set_reporting_rates(spark, landed),
        "dataSet_uid", "district_uid", "year_month", "expected_reports", "completed_reports", "timely_reports", "completeness_percent", "timeliness_percent",
    )
    assert found == {
        ("S", "D", "2024-01", 2, 1, 1, 50.0, 50.0),
        ("S", "D", "2024-02", 2, 1, 0, 50.0, 0.0),
        ("S", None, "2024-01", 1, 0, 0, 0.0, 0.0),
        ("S", None, "2024-02", 1, 0, 0, 0.0, 0.0),
        ("T", "D", "2024-01", 1, 0, 0, 0.0, 0.0),
        ("T", "D", "2024-02", 1, 1, 0, 100.0, 0.0),
    }


def test_scorecard_puts_reports_and_records_side_by_side(spark, landed):
    columns = ["year_month", "expected_reports", "completed_reports", "records", "missing_records", "outliers", "completeness_percent", "usable_percent"]
    assert rows_of(jobs.district_quality_scorecard(spark, landed).where("district_uid = 'D'"), *columns) == {
        ("2024-01", 3, 1, 4, 0, 0, 33.3, 100.0),
        ("2024-02", 3, 2, 1, 1, 0, 66.7, 0.0),
        ("2024-03", 0, 0, 1, 0, 0, None, 100.0),
    }
