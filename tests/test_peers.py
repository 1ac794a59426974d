"""Exact medians over units and months, on hand-written totals."""

from __future__ import annotations

from hmis_analytics import jobs
from tests.landed import land, record, rows_of, snapshot, tree

NUMBERS = snapshot(1, ("a", "Visits", "NUMBER"), ("b", "Doses", "NUMBER"))


def test_a_total_on_the_edge_is_no_outlier(spark, scratch):
    units = [f"F{i}" for i in range(1, 7)]
    values = {"202401": ["1", "2", "3", "4", "100"], "202402": ["0.1", "0.2", "0.3", "0.4", "0.6"], "202403": ["5", "5", "5", "5", "9"]}
    rows = [record(1, "a", u, p, v) for p, listed in values.items() for u, v in zip(units, listed, strict=False)]
    rows += [record(1, "a", "D", "202401", "5000"), rows[4], record(1, "a", "F1", "202404", "n/a")]
    folder = land(spark, f"{scratch}/in", org_units=tree(*units), metadata_exports=[NUMBERS], data_values=rows)
    found = rows_of(jobs.unit_value_outliers(spark, folder), "orgUnit_uid", "dataElement_uid", "year_month", "total", "median_total", "mad")
    # February's 0.6 lies exactly three times 0.1 from 0.3; March has no spread; the district is no facility.
    assert found == {("F5", "a", "2024-01", 100.0, 3.0, 1.0)}


def test_even_numbers_of_totals(spark, scratch):
    units = ["F1", "F2", "F3", "F4"]
    rows = [record(1, "a", u, "202401", v) for u, v in zip(units, ["1", "2", "3", "50"], strict=True)]
    folder = land(spark, f"{scratch}/in", org_units=tree(*units), metadata_exports=[NUMBERS], data_values=rows)
    # Distances from 2.5 are 0.5, 0.5, 1.5 and 47.5.
    assert rows_of(jobs.unit_value_outliers(spark, folder), "orgUnit_uid", "total", "median_total", "mad") == {("F4", 50.0, 2.5, 1.0)}


def test_silent_facilities_are_filled_from_their_past(spark, scratch):
    rows = [
        record(1, "a", "F1", "202301", "90"),
        record(1, "a", "F1", "202302", "10"),
        record(1, "a", "F1", "202304", "21"),
        record(1, "a", "F2", "202402", "4"),
        record(1, "b", "F2", "202402", "8"),
    ]
    folder = land(
        spark,
        f"{scratch}/in",
        org_units=tree("F1", "F2"),
        metadata_exports=[NUMBERS],
        data_values=rows,
        data_sets=[{"id": "S", "dataElements": ["a", "unknown"]}],
        data_set_units=[{"orgUnit": u, "dataSet": "S"} for u in ("F1", "F2", "F2", "Fx")],
    )
    columns = ["country_name", "dataElement_uid", "year_month", "reported_units", "filled_units", "empty_units", "reported_total", "filled_total"]
    assert rows_of(jobs.filled_service_volumes(spark, folder), *columns) == {
        ("Country", "a", "2023-01", 1, 0, 1, 90.0, 90.0),
        ("Country", "a", "2023-02", 1, 0, 1, 10.0, 10.0),
        ("Country", "a", "2023-04", 1, 0, 1, 21.0, 21.0),
        ("Country", "a", "2024-02", 1, 1, 0, 4.0, 19.5),  # 15.5 from the last twelve months, without January
        *((None, "a", month, 0, 0, 1, 0.0, 0.0) for month in ("2023-01", "2023-02", "2023-04", "2024-02")),
    }
