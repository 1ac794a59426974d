"""The record chain from landed records to the wide fact.

Each stage adds columns to the rows of the stage before it; the stages are
exposed separately because several reports start from an earlier stage.
Dimension lookups are broadcast (metadata and programmes are bounded; the
tree is broadcast under its row bound), so the record side is never
shuffled by the chain itself.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from hmis_analytics.operators import hierarchy, ingest, metadata, quality, star
from hmis_analytics.sources.tables import ExportTables

RESOLVE_COLUMNS = ingest.ROW_COLUMNS + metadata.RESOLVED_COLUMNS
HIERARCHY_COLUMNS = RESOLVE_COLUMNS + hierarchy.GEO_COLUMNS
FACT_COLUMNS = HIERARCHY_COLUMNS + [
    "typed_value",
    "period_start",
    "period_end",
    "lastUpdated_ts",
    "lastUpdated_date",
    "days_since_period_end",
    "is_late_reported",
    "is_explicit_zero",
    "is_missing_value",
    "program_uid",
    "health_area",
    "country",
    "year_month",
]


class RecordChain:
    """Stages of the record chain over one set of export tables.

    ``valid`` defaults to the valid rows of ``data_values``; pass any other
    valid-row DataFrame (deduplicated, merged with a later delivery, a
    stream micro-batch) to run the same chain over it. With
    ``drop_unresolved`` only rows whose element, option combo and org unit
    all resolve enter the chain. ``snapshots`` replaces the landed metadata
    snapshots, to see the records as an earlier one described them.
    """

    def __init__(
        self,
        tables: ExportTables,
        valid: DataFrame | None = None,
        drop_unresolved: bool = False,
        snapshots: DataFrame | None = None,
    ):
        self.tables = tables
        self.snapshots = snapshots if snapshots is not None else tables.metadata_exports
        self._valid = valid
        self.drop_unresolved = drop_unresolved

    @cached_property
    def records(self) -> DataFrame:
        return ingest.flatten_records(self.tables.data_values)

    @cached_property
    def valid(self) -> DataFrame:
        rows = self._valid if self._valid is not None else ingest.valid_rows(self.records)
        if self.drop_unresolved:
            rows = metadata.resolved_only(rows, self.elements, self.combos, self.org_lookup, self.tables.org_units_rows)
        return rows

    @cached_property
    def quarantine(self) -> DataFrame:
        return ingest.quarantined(self.records)

    @cached_property
    def elements(self) -> DataFrame:
        return metadata.element_lookup(self.snapshots)

    @cached_property
    def combos(self) -> DataFrame:
        return metadata.combo_lookup(self.snapshots)

    @cached_property
    def org_lookup(self) -> DataFrame:
        return metadata.org_unit_lookup(self.tables.org_units)

    @cached_property
    def org_dim(self) -> DataFrame:
        return hierarchy.org_dimension(self.tables.org_units, self.tables.org_units_rows)

    def resolved_with(self, org_table: DataFrame) -> DataFrame:
        return metadata.resolve_metadata(
            self.valid, self.elements, self.combos, org_table, self.tables.org_units_rows
        )

    @cached_property
    def resolved(self) -> DataFrame:
        return self.resolved_with(self.org_lookup).select(*RESOLVE_COLUMNS)

    @cached_property
    def hierarchy(self) -> DataFrame:
        return hierarchy.finish_hierarchy(self.resolved_with(self.org_dim)).select(*HIERARCHY_COLUMNS)

    @cached_property
    def typed(self) -> DataFrame:
        return quality.with_typed_value(self.resolved)

    @cached_property
    def typed_hierarchy(self) -> DataFrame:
        return quality.with_typed_value(self.hierarchy)

    @cached_property
    def flagged_hierarchy(self) -> DataFrame:
        return quality.with_quality_flags(quality.with_reporting_lag(self.typed_hierarchy))

    @cached_property
    def fact(self) -> DataFrame:
        return star.attach_programs(self.flagged_hierarchy, self.tables.programs).select(*FACT_COLUMNS)

    def unresolved_elements(self) -> DataFrame:
        return metadata.unresolved_elements(self.valid, self.elements)

    def unresolved_combos(self) -> DataFrame:
        return metadata.unresolved_combos(self.valid, self.combos)

    def unresolved_org_units(self) -> DataFrame:
        return metadata.unresolved_org_units(self.valid, self.org_lookup, self.tables.org_units_rows)
