"""Silent facility-months and runs of them, on rows built here."""

from __future__ import annotations

from hmis_analytics.operators import gaps, ingest
from hmis_analytics.sources.tables import DATA_VALUES_SCHEMA, ORG_UNITS_SCHEMA


def test_missing_months_and_runs(spark):
    months = ["202401", "202402", "202403", "202404", "202405", "202406", "202407"]
    sent = {"F1": months, "F2": ["202401", "202405"], "F3": []}
    recs = [(1, "E", p, u, "C", "A", "1", None, None, None, None, None) for u, ps in sent.items() for p in ps]
    recs.append((1, "E", "2024W07", "F3", "C", "A", "1", None, None, None, None, None))
    valid = ingest.valid_rows(ingest.flatten_records(spark.createDataFrame(recs, DATA_VALUES_SCHEMA)))
    org = spark.createDataFrame(
        [(u, u, None, None, 4, f"/K/R/D/{u}", None, None, None, None) for u in sent]
        + [("D", "D", None, None, 3, "/K/R/D", None, None, None, None)],
        ORG_UNITS_SCHEMA,
    )
    missing = gaps.missing_reports(valid, org)
    got = sorted((r["orgUnit_uid"], r["year_month"]) for r in missing.collect())
    assert [m for u, m in got if u == "F2"] == ["2024-02", "2024-03", "2024-04", "2024-06", "2024-07"]
    assert len([1 for u, _ in got if u == "F3"]) == 7 and not [1 for u, _ in got if u in ("F1", "D")]
    runs = sorted(tuple(r) for r in gaps.consecutive_missing_months(missing).collect())
    assert runs == [("F2", "2024-02", "2024-04", 3), ("F3", "2024-01", "2024-07", 7)]
