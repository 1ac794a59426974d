"""A landing folder with a few hand-written rows; every table not given is empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hmis_analytics.sources.tables import SCHEMAS, table_path


def land(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write the rows (as dicts; absent fields are NULL) and return the folder."""
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(f) for f in schema.fieldNames()) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def record(export_id: int, element: str, unit: str, period: str, value: str | None, updated: str = "2024-02-01T00:00:00", combo: str = "C") -> dict:
    """One observation record."""
    return {
        "export_id": export_id,
        "dataElement": element,
        "orgUnit": unit,
        "period": period,
        "categoryOptionCombo": combo,
        "value": value,
        "lastUpdated": updated,
    }


def export(export_id: int, received: str) -> dict:
    """An envelope received on a day."""
    return {"export_id": export_id, "received_at": dt.datetime.fromisoformat(received)}


def snapshot(number: int, *elements: tuple, date: str | None = None) -> dict:
    """A metadata snapshot of (id, name, value type) elements, all of them additive."""
    entries = [{"id": i, "name": n, "valueType": t, "aggregationType": "SUM"} for i, n, t in elements]
    return {"snapshot_id": number, "date": date or f"2024-0{number}-01", "dataElements": entries, "categoryOptionCombos": []}


def tree(*facilities: str) -> list[dict]:
    """A country K, region R, district D and its facilities."""
    above = [("K", "Country", 1, "/K"), ("R", "Region", 2, "/K/R"), ("D", "District", 3, "/K/R/D")]
    units = [(f, f"Facility {f}", 4, f"/K/R/D/{f}") for f in facilities]
    return [{"id": i, "name": n, "level": level, "path": p} for i, n, level, p in [*above, *units]]


def rows_of(df, *columns: str) -> set[tuple]:
    """The rows of a result as a set; fails if a row repeats."""
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found)), found
    return set(found)
