"""Figures and definitions as they were known at earlier times, on hand-written rows."""

from __future__ import annotations

from hmis_analytics import jobs
from tests.landed import export, land, record, rows_of, snapshot, tree


def test_each_month_keeps_the_figures_it_knew(spark, scratch):
    january = [
        record(1, "a", "F1", "202401", "10"),
        record(1, "a", "F1", "202401", "10"),
        record(2, "a", "F2", "202401", "5"),
        record(4, "a", "F9", "202401", "1000"),
    ]
    corrected = [record(2, "a", "F1", "202401", "7", "2024-02-20T00:00:00"), record(3, "a", "F1", "202401", "99", "2023-12-31T00:00:00")]
    folder = land(
        spark,
        f"{scratch}/in",
        org_units=tree("F1", "F2"),
        metadata_exports=[snapshot(1, ("a", "Visits", "NUMBER"))],
        programs=[{"id": "P", "healthArea": "HIV", "country": "Country", "dataElements": ["a"]}],
        value_exports=[export(1, "2024-01-31T10:00:00"), export(2, "2024-02-25T10:00:00"), export(3, "2024-04-01T10:00:00"), export(5, "2024-03-09T10:00:00")],
        data_values=january,
        value_updates=[*corrected, record(3, "a", "F1", "202403", "n/a")],
    )
    found = rows_of(jobs.restatement_history(spark, folder), "known_month", "health_area", "year_month", "rows", "total_service_volume")
    assert found == {
        ("2024-01", "HIV", "2024-01", 1, 10.0),
        ("2024-02", "HIV", "2024-01", 2, 12.0),  # F1 corrected to 7, F2 new
        ("2024-03", "HIV", "2024-01", 2, 12.0),  # nothing new arrived
        ("2024-04", "HIV", "2024-01", 2, 12.0),  # an older version arrives late and changes nothing
        ("2024-04", "HIV", "2024-03", 1, None),
    }


def test_a_definition_that_returns_has_two_rows(spark, scratch):
    folder = land(
        spark,
        f"{scratch}/in",
        metadata_exports=[
            snapshot(1, ("a", "Visits", "NUMBER"), ("b", None, None), ("a", "Visits", "NUMBER")),
            snapshot(2, ("a", "Visits", "INTEGER"), ("b", None, None)),
            snapshot(4, ("a", "Visits", "NUMBER"), ("a", "visits", "NUMBER")),
        ],
    )
    history = jobs.dim_data_element_history(spark, folder)
    columns = ["dataElement_uid", "dataElement_name", "valueType", "first_snapshot_id", "valid_from", "valid_to", "is_current"]
    assert rows_of(history, *columns) == {
        ("a", "Visits", "NUMBER", 1, "2024-01-01", "2024-02-01", False),
        ("a", "Visits", "INTEGER", 2, "2024-02-01", "2024-04-01", False),
        ("a", "Visits", "NUMBER", 4, "2024-04-01", None, True),
        ("a", "visits", "NUMBER", 4, "2024-04-01", None, True),
        ("b", None, None, 1, "2024-01-01", "2024-04-01", False),
    }
    assert rows_of(history.where("is_current"), *columns[:3]) == rows_of(jobs.element_lookup(spark, folder), *columns[:3])


def test_retyped_elements_list_the_values_that_read_differently(spark, scratch):
    count, number = "INTEGER_ZERO_OR_POSITIVE", "NUMBER"
    folder = land(
        spark,
        f"{scratch}/in",
        metadata_exports=[
            snapshot(1, ("a", "Visits", "TEXT"), ("b", "Doses", count)),
            snapshot(2, ("a", "Visits", number), ("b", "Doses", count), ("c", "Beds", number), ("c", "Beds", "TEXT"), ("d", "Rooms", None)),
            snapshot(3, ("a", "Visits", count), ("a", "Other name", count), ("b", "Doses", count), ("c", "Beds", count), ("d", "Rooms", number)),
        ],
        data_values=[record(1, e, "F1", "202401", v) for e in "abcd" for v in ("12.5", "12", "x")],
    )
    found = rows_of(jobs.element_type_drift_impact(spark, folder), "dataElement_uid", "raw_value", "old_valueType", "new_valueType", "old_typed_value", "new_typed_value")
    assert found == {
        ("a", "12.5", number, count, 12.5, None),
        ("d", "12.5", None, number, None, 12.5),
        ("d", "12", None, number, None, 12.0),
    }
