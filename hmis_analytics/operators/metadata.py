"""Metadata lookups and resolution of records by UID.

Element and option-combo lookups come from the latest metadata snapshot,
which is small and does not grow with the data, so they are broadcast. The
org-unit lookup grows with the tree and is broadcast only under a row bound.
Matching is exact, case-sensitive equality; a NULL UID never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hmis_analytics.operators.ingest import latest_snapshot
from hmis_analytics.operators.joins import bounded, broadcast_if_small


def element_entries(metadata_exports: DataFrame, latest_only: bool = True) -> DataFrame:
    """One row per ``dataElements`` entry (with its ``snapshot_id``)."""
    snaps = latest_snapshot(metadata_exports) if latest_only else metadata_exports
    return snaps.select("snapshot_id", F.inline("dataElements"))


def combo_entries(metadata_exports: DataFrame, latest_only: bool = True) -> DataFrame:
    snaps = latest_snapshot(metadata_exports) if latest_only else metadata_exports
    return snaps.select("snapshot_id", F.inline("categoryOptionCombos"))


def element_lookup(metadata_exports: DataFrame) -> DataFrame:
    """Distinct (UID, name, value type) of the latest snapshot's elements."""
    return element_entries(metadata_exports).select(
        F.col("id").alias("dataElement_uid"),
        F.col("name").alias("dataElement_name"),
        F.col("valueType"),
    ).distinct()


def combo_lookup(metadata_exports: DataFrame) -> DataFrame:
    """Distinct (UID, name) of the latest snapshot's option combos."""
    return combo_entries(metadata_exports).select(
        F.col("id").alias("categoryOptionCombo_uid"),
        F.col("name").alias("categoryOptionCombo_name"),
    ).distinct()


def org_unit_lookup(org_units: DataFrame) -> DataFrame:
    """Distinct (UID, name, level, path) of the organisation tree."""
    return org_units.select(
        F.col("id").alias("orgUnit_uid"),
        F.col("name").alias("orgUnit_name"),
        F.col("level").alias("orgUnit_level"),
        F.col("path").alias("orgUnit_path"),
    ).distinct()


RESOLVED_COLUMNS = [
    "dataElement_name",
    "valueType",
    "categoryOptionCombo_name",
    "orgUnit_name",
    "orgUnit_level",
    "orgUnit_path",
]


def resolve_metadata(
    rows: DataFrame,
    elements: DataFrame,
    combos: DataFrame,
    org_units: DataFrame,
    org_units_rows: int,
) -> DataFrame:
    """Left lookups of element, option combo and org unit; every row survives.

    ``org_units`` is the org-unit lookup, or any table keyed by
    ``orgUnit_uid`` with the lookup's multiplicity (extra columns are kept).
    """
    return (
        rows.join(bounded(elements), "dataElement_uid", "left")
        .join(bounded(combos), "categoryOptionCombo_uid", "left")
        .join(broadcast_if_small(org_units, org_units_rows), "orgUnit_uid", "left")
    )


def _known_ids(lookup: DataFrame, key: str) -> DataFrame:
    return lookup.select(key).where(F.col(key).isNotNull()).distinct()


def unresolved(rows: DataFrame, lookup: DataFrame, key: str, bound_rows: int | None = None) -> DataFrame:
    """Whole rows whose ``key`` matches no lookup UID (NULL keys included)."""
    ids = _known_ids(lookup, key)
    ids = bounded(ids) if bound_rows is None else broadcast_if_small(ids, bound_rows)
    return rows.join(ids, key, "left_anti")


def unresolved_elements(rows: DataFrame, elements: DataFrame) -> DataFrame:
    return unresolved(rows, elements, "dataElement_uid")


def unresolved_combos(rows: DataFrame, combos: DataFrame) -> DataFrame:
    return unresolved(rows, combos, "categoryOptionCombo_uid")


def unresolved_org_units(rows: DataFrame, org_lookup: DataFrame, org_units_rows: int) -> DataFrame:
    return unresolved(rows, org_lookup, "orgUnit_uid", org_units_rows)


def unresolved_stats(
    rows: DataFrame, elements: DataFrame, combos: DataFrame, org_lookup: DataFrame, org_units_rows: int
) -> DataFrame:
    """Counts of rows with an unknown element, option combo and org unit.

    Each lookup is reduced to its distinct UIDs with a marker column, so the
    left joins keep the row count and one aggregate counts all three.
    """

    def marked(lookup: DataFrame, key: str, flag: str) -> DataFrame:
        return _known_ids(lookup, key).withColumn(flag, F.lit(True))

    joined = (
        rows.select("dataElement_uid", "categoryOptionCombo_uid", "orgUnit_uid")
        .join(bounded(marked(elements, "dataElement_uid", "de_known")), "dataElement_uid", "left")
        .join(bounded(marked(combos, "categoryOptionCombo_uid", "coc_known")), "categoryOptionCombo_uid", "left")
        .join(
            broadcast_if_small(marked(org_lookup, "orgUnit_uid", "ou_known"), org_units_rows),
            "orgUnit_uid",
            "left",
        )
    )
    return joined.agg(
        F.count_if(F.col("de_known").isNull()).alias("unresolved_de"),
        F.count_if(F.col("coc_known").isNull()).alias("unresolved_coc"),
        F.count_if(F.col("ou_known").isNull()).alias("unresolved_ou"),
    )


def resolved_only(rows: DataFrame, elements: DataFrame, combos: DataFrame, org_lookup: DataFrame, org_units_rows: int) -> DataFrame:
    """Rows whose element, option combo and org unit all match a lookup UID."""
    return (
        rows.join(bounded(_known_ids(elements, "dataElement_uid")), "dataElement_uid", "left_semi")
        .join(bounded(_known_ids(combos, "categoryOptionCombo_uid")), "categoryOptionCombo_uid", "left_semi")
        .join(broadcast_if_small(_known_ids(org_lookup, "orgUnit_uid"), org_units_rows), "orgUnit_uid", "left_semi")
    )
