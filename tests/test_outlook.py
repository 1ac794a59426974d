"""Published figures, months that fill up and forecasts, on hand-written and random rows."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from hmis_analytics import jobs
from hmis_analytics.operators import outlook, release
from tests.landed import land, record, rows_of, snapshot

HISTORY = "known_month string, health_area string, year_month string, total_service_volume double"
VOLUMES = "country_name string, dataElement_uid string, year_month string, filled_total double"


def hide_by_hand(districts: dict[str, Decimal]) -> dict[str | None, float | None]:
    """Hide one district after the other, as a clerk would."""
    hidden = {d for d, total in districts.items() if 0 < total < 5}
    country = sum(districts.values())
    shown = not 0 < country < 5
    while hidden and (len(hidden) < 2 or sum(districts[d] for d in hidden) <= len(hidden)):
        rest = [(total, d) for d, total in districts.items() if total > 0 and d not in hidden]
        if not rest:
            shown = False
            break
        hidden.add(min(rest)[1])
    return {d: None if d in hidden else float(total) for d, total in districts.items()} | {None: float(country) if shown else None}


def test_small_counts_cannot_be_worked_out(spark):
    rng = random.Random(4)
    units = [(f"{c}{d}", f"/{c}/R/{c}{d}") for c in "KL" for d in range(5)] + [("K", "/K")]
    pick = ["1", "1", "0.5", "2", "4.999999", "5", "6", "0", "-3", "40"]
    totals = [(u, "a", f"m{m}", Decimal(rng.choice(pick))) for m in range(150) for u, _ in units if rng.random() < 0.6]
    totals += [("K1", "not additive", "m1", Decimal(9)), ("elsewhere", "a", "m1", Decimal(9))]
    found = release.public_release(
        spark.createDataFrame(totals, "orgUnit_uid string, dataElement_uid string, year_month string, total decimal(34,6)"),
        spark.createDataFrame([("a",)], "dataElement_uid string"),
        spark.createDataFrame([*units, *units], "id string, path string"),
        len(units),
    )
    by_country = defaultdict(dict)
    for unit, element, month, total in totals:
        if element == "a" and len(unit) == 2:
            by_country[unit[0], month][unit] = total
    expected = {(c, d, "a", m, total) for (c, m), own in by_country.items() for d, total in hide_by_hand(own).items()}
    assert rows_of(found, "country_uid", "district_uid", "dataElement_uid", "year_month", "published_total") == expected


def test_a_record_sent_again_changes_no_published_figure(spark, scratch):
    units = [{"id": i, "name": i, "level": p.count("/"), "path": p} for i, p in [("K", "/K"), ("D", "/K/R/D"), ("F", "/K/R/D/F")]]
    rows = [record(1, "a", "F", "202401", "7"), record(2, "a", "F", "202401", "7"), record(1, "a", "D", "202401", "2"), record(1, "a", "K", "202401", "90")]
    folder = land(spark, f"{scratch}/in", org_units=units, metadata_exports=[snapshot(1, ("a", "Visits", "NUMBER"))], data_values=rows)
    assert rows_of(jobs.public_release(spark, folder), "country_uid", "district_uid", "published_total") == {("K", "D", 9.0), ("K", None, 9.0)}


def test_months_grow_as_earlier_ones_did(spark):
    history = [
        ("2024-01", "Malaria", "2024-01", 10.0),
        ("2024-02", "Malaria", "2024-01", 15.0),
        ("2024-02", "Malaria", "2024-02", 20.0),
        ("2024-02", "Malaria", "2024-03", 99.0),
        ("2024-02", "Malaria", None, 99.0),
        ("2024-02", None, "2024-01", 4.0),
        ("2024-01", None, "2023-12", None),
        ("2024-02", None, "2023-12", 8.0),
        ("2024-02", None, "2024-02", 3.0),
    ]
    found = rows_of(outlook.expected_final_volumes(spark.createDataFrame(history, HISTORY)), "health_area", "year_month", "known_volume", "expected_final_volume")
    assert found == {
        ("Malaria", "2024-01", 15.0, 15.0),
        ("Malaria", "2024-02", 20.0, 30.0),
        # Nothing was known at first, so nothing can be said about growth.
        (None, "2023-12", 8.0, 8.0),
        (None, "2024-01", 4.0, 4.0),
        (None, "2024-02", 3.0, 3.0),
    }


def test_forecasts_see_earlier_months_only(spark):
    rng = random.Random(6)
    months = [f"{y}-{m:02d}" for y in (2022, 2023) for m in range(1, 13)]
    rows = [("K", "same", m, 0.1) for m in months] + [(None, "short", m, 1.0) for m in months[:11]]
    noisy = [(None, "noisy", m, float(rng.randrange(100))) for m in months]

    def run(extra):
        found = outlook.volume_forecast(spark.createDataFrame(rows + extra, VOLUMES)).collect()
        return {(r.dataElement_uid, r.year_month): (r.actual, r.forecast) for r in found}

    before, after = run(noisy), run([*noisy[:20], (None, "noisy", months[20], 5000.0), *noisy[21:]])
    ahead = ["2024-01", "2024-02", "2024-03"]
    assert set(before) == {(e, m) for e in ("same", "noisy") for m in [*months[12:], *ahead]}
    assert {before["same", m] for m in months[12:]} == {(0.1, 0.1)} and {before["same", m] for m in ahead} == {(None, 0.1)}
    assert all(before["noisy", m][1] == after["noisy", m][1] for m in months[12:21])
    assert any(before["noisy", m][1] != after["noisy", m][1] for m in [*months[21:], *ahead])
    assert all(forecast >= 0 for _, forecast in before.values())
