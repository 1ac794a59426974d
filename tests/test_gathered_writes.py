"""Tables written by month: records are moved while they are narrow, and only once."""

from __future__ import annotations

import pytest

from hmis_analytics import jobs
from tests.landed import land, record, snapshot, tree


@pytest.fixture()
def folder(spark, scratch):
    months = ["202401", "202402", "202403", "2024W1"]
    first = [record(1, "E", "F", m, "5") for m in months]
    later = [record(2, "E", "F", m, "6", "2024-06-01T00:00:00") for m in months[:2]]
    return land(
        spark, f"{scratch}/in", org_units=tree("F"), metadata_exports=[snapshot(1, ("E", "Visits", "NUMBER"))],
        data_values=first + later, value_updates=[record(3, "E", "F", "202403", "9", "2024-07-01T00:00:00")],
    )


@pytest.mark.parametrize("name", ["upsert_updates", "incremental_load", "withdraw_exports"])
def test_replaced_months_are_not_checkpointed(spark, folder, monkeypatch, name):
    def refuse(*_):
        raise AssertionError("rows were checkpointed")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    assert getattr(jobs, name)(spark, folder).count() > 0
