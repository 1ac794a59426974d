"""Runnable jobs: each takes a session and the folder of landed export tables.

Every job reads the export tables under ``data_dir`` with their fixed
schemas and returns a DataFrame (jobs that publish datasets also write
them, under a fresh folder of the session's output location; see
:mod:`hmis_analytics.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hmis_analytics.operators import (
    approx,
    checks,
    dedup,
    drift,
    forms,
    gaps,
    hierarchy,
    ingest,
    metadata,
    outlook,
    peers,
    quality,
    release,
    reports,
    series,
    star,
)
from hmis_analytics.plans import incremental
from hmis_analytics.plans.chain import RecordChain
from hmis_analytics.plans.incremental import incremental_fact_load
from hmis_analytics.plans.metadata_refresh import earlier_snapshots, refresh_metadata
from hmis_analytics.plans.publish import publish_fact, read_fact, write_fact
from hmis_analytics.plans.resumable import committed_rows
from hmis_analytics.plans.resumable import resumable_ingest as run_resumable_ingest
from hmis_analytics.plans.restatement import restatement_history as restate
from hmis_analytics.plans.warehouse import build_warehouse as build
from hmis_analytics.plans.withdrawal import withdraw_documents
from hmis_analytics.session import new_run_dir
from hmis_analytics.sources.sinks import write_partitioned, write_table
from hmis_analytics.sources.tables import ExportTables


def _chain(spark: SparkSession, data_dir: str) -> RecordChain:
    return RecordChain(ExportTables(spark, data_dir))


def _chain_by_month(tables: ExportTables, snapshots: DataFrame | None = None) -> RecordChain:
    """The record chain over records dealt by month, for a fact that is written whole."""
    return RecordChain(tables, valid=incremental.by_month(ingest.ingest(tables.table("data_values"))), snapshots=snapshots)


def _published(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a table in a fresh folder, and read it back."""
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- ingest -----------------------------------------------------------------


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observation records; the quarantine is written as a side output."""
    chain = _chain(spark, data_dir)
    write_table(chain.quarantine, f"{new_run_dir(spark, 'ingest')}/quarantine/schema_violations")
    return chain.valid


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records missing the element, period or org unit, written as a table."""
    return _published(_chain(spark, data_dir).quarantine, "quarantined_rows")


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of ingest counts: records read, quarantined and valid, and the sizes of the other inputs."""
    t = ExportTables(spark, data_dir)
    return ingest.ingest_stats(t.data_values, t.value_exports, t.org_units, t.metadata_exports, t.programs)


def export_document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export document: records carried, records quarantined, and whether its envelope is corrupt."""
    t = ExportTables(spark, data_dir)
    return ingest.export_document_stats(t.value_exports, t.data_values, t.value_updates)


# --- metadata ---------------------------------------------------------------


def element_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (UID, name, value type) of the data elements in the latest metadata snapshot."""
    return metadata.element_lookup(ExportTables(spark, data_dir).metadata_exports)


def combo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (UID, name) of the category option combos in the latest metadata snapshot."""
    return metadata.combo_lookup(ExportTables(spark, data_dir).metadata_exports)


def org_unit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (UID, name, level, path) of the organisation tree."""
    return metadata.org_unit_lookup(ExportTables(spark, data_dir).org_units)


def resolve_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with element, option-combo and org-unit attributes attached; unresolved records kept."""
    return _chain(spark, data_dir).resolved


def unresolved_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose data element is unknown, written as a side output and read back."""
    return _published(_chain(spark, data_dir).unresolved_elements(), "unresolved_data_elements")


def unresolved_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose option combo is unknown or NULL, written as a side output and read back."""
    return _published(_chain(spark, data_dir).unresolved_combos(), "unresolved_category_option_combos")


def unresolved_org_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose org unit is not in the tree, written as a side output and read back."""
    return _published(_chain(spark, data_dir).unresolved_org_units(), "unresolved_org_units")


def unresolved_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of valid records with an unknown element, option combo and org unit."""
    c = _chain(spark, data_dir)
    return metadata.unresolved_stats(c.valid, c.elements, c.combos, c.org_lookup, c.tables.org_units_rows)


# --- hierarchy and quality --------------------------------------------------


def org_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved records with country, region, district and facility from the unit's path."""
    return _chain(spark, data_dir).hierarchy


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved records with the text value parsed under the element's value type."""
    return _chain(spark, data_dir).typed


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with month bounds, parsed update time and days after the period end."""
    rows = quality.with_reporting_lag(_chain(spark, data_dir).valid)
    return rows.select(
        "export_id",
        "dataElement_uid",
        "period",
        "orgUnit_uid",
        "categoryOptionCombo_uid",
        "attributeOptionCombo_uid",
        "lastUpdated",
        "period_start",
        "period_end",
        "lastUpdated_ts",
        "lastUpdated_date",
        "days_since_period_end",
    )


def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records flagged late (over 60 days), explicitly zero, or missing a value."""
    rows = quality.with_quality_flags(quality.with_reporting_lag(_chain(spark, data_dir).valid))
    return rows.select(
        "export_id",
        "dataElement_uid",
        "period",
        "orgUnit_uid",
        "categoryOptionCombo_uid",
        "attributeOptionCombo_uid",
        "raw_value",
        "days_since_period_end",
        "is_late_reported",
        "is_explicit_zero",
        "is_missing_value",
    )


def expected_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per programme country text, the distinct elements its programmes expect."""
    return quality.expected_indicators(ExportTables(spark, data_dir).programs)


def _completeness(chain: RecordChain) -> DataFrame:
    return quality.facility_completeness(chain.typed_hierarchy, chain.tables.programs)


def facility_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values reported per unit and period against the indicators the country expects."""
    return _published(_completeness(_chain(spark, data_dir)), "facility_completeness")


def facility_completeness_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness over distinct expected elements only, so never above 100 percent."""
    c = _chain(spark, data_dir)
    return quality.facility_completeness_strict(c.typed_hierarchy, c.tables.programs)


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values of a parsed value type that do not parse."""
    return quality.unparseable_values(_chain(spark, data_dir).typed)


def invalid_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period texts that are not exactly yyyyMM, with row counts and the month they are read as."""
    return quality.invalid_periods(_chain(spark, data_dir).valid)


def percentage_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage values below 0 or above 100."""
    return quality.percentage_out_of_range(_chain(spark, data_dir).typed)


def element_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per element: rows, typed values, zeros, missing values and the typed range and mean."""
    return quality.element_value_profile(_chain(spark, data_dir).typed)


# --- star schema ------------------------------------------------------------


def dim_data_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-element dimension: the element lookup of the latest snapshot."""
    return _published(metadata.element_lookup(ExportTables(spark, data_dir).metadata_exports), "dim_data_element")


def dim_org_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Org-unit dimension of the units seen in the records, with their geography names."""
    return _published(star.dim_org_unit(_chain(spark, data_dir).hierarchy), "dim_org_unit")


def dim_org_unit_from_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Org-unit dimension of the whole tree, including units that never report."""
    t = ExportTables(spark, data_dir)
    return hierarchy.dim_org_unit_from_tree(t.org_units, t.org_units_rows)


def dim_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period dimension: each observed period with month bounds and calendar labels."""
    return _published(star.dim_period(_chain(spark, data_dir).valid), "dim_period")


def dim_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme dimension: one row per programme row with its element list."""
    return _published(star.dim_program(ExportTables(spark, data_dir).programs), "dim_program")


def program_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme-to-element bridge: one row per listed element."""
    return quality.program_bridge(ExportTables(spark, data_dir).programs)


def fact_service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide fact, written partitioned by health area then month, read back."""
    return publish_fact(_chain_by_month(ExportTables(spark, data_dir)).fact, gathered=True)


# --- reports ----------------------------------------------------------------


def service_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of typed values per health area and quarter."""
    return _published(reports.service_volumes(_chain(spark, data_dir).fact), "service_volumes")


def service_volumes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of typed values per country, health area and quarter."""
    return reports.service_volumes_by_country(_chain(spark, data_dir).fact)


def service_volumes_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service volume per health area and quarter over additive (SUM) elements only."""
    c = _chain(spark, data_dir)
    return reports.service_volumes_additive(c.fact, c.tables.metadata_exports)


def zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a zero value per health area and reporting unit."""
    return reports.zero_counts(_chain(spark, data_dir).fact)


def zero_periods_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct periods with a zero value per health area and reporting unit."""
    return reports.zero_periods_distinct(_chain(spark, data_dir).fact)


def top_underreporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per health area, the units with the five highest zero counts, ties included."""
    return _published(reports.top_underreporters(_chain(spark, data_dir).fact), "top_underreporters")


def reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and period, units that reported against level-4 units seen in the country."""
    return _published(reports.reporting_rate(_chain(spark, data_dir).fact), "reporting_rate")


def district_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and period, units that reported against level-4 units seen in the district."""
    return reports.district_reporting_rate(_chain(spark, data_dir).fact)


def reporting_rate_from_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting rate with expected facilities taken from the organisation tree."""
    c = _chain(spark, data_dir)
    return reports.reporting_rate_from_tree(c.fact, c.tables.org_units, c.tables.org_units_rows)


def country_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean facility completeness per country and period."""
    return _published(reports.country_completeness(_completeness(_chain(spark, data_dir))), "country_completeness")


def low_completeness_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries below 80 percent mean completeness in at least three periods."""
    return _published(reports.low_completeness_countries(reports.country_completeness(_completeness(_chain(spark, data_dir)))), "low_completeness_countries")


def country_completeness_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each country's mean completeness within its period."""
    return reports.country_completeness_rank(reports.country_completeness(_completeness(_chain(spark, data_dir))))


def completeness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean completeness per period rolled up by district, region and country."""
    c = _chain(spark, data_dir)
    return reports.completeness_rollup(_completeness(c), c.tables.org_units, c.tables.org_units_rows)


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-by-country coverage in wide form: one 0/1 column per country."""
    return reports.coverage_matrix(_chain(spark, data_dir).fact)


def facility_completeness_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility completeness over records whose element, combo and unit all resolve."""
    chain = RecordChain(ExportTables(spark, data_dir), drop_unresolved=True)
    return quality.facility_completeness(chain.typed_hierarchy, chain.tables.programs)


def element_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every element and country of the fact, whether any record exists (long form)."""
    return _published(reports.element_country_coverage(_chain(spark, data_dir).fact), "element_country_coverage")


def late_reporting_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of records reported over 60 days late, per country and month."""
    return reports.late_reporting_share(_chain(spark, data_dir).flagged_hierarchy)


# --- current values and incremental loads -----------------------------------


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of each observation key: latest update, then greatest value, then first export."""
    return dedup.latest_values(_chain(spark, data_dir).valid)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys with two or more records, with their distinct values and exports."""
    return dedup.duplicate_keys(_chain(spark, data_dir).valid)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that occur more than once with every column equal."""
    return dedup.exact_duplicates(_chain(spark, data_dir).valid)


def service_volumes_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service volume per health area and quarter over current values only."""
    tables = ExportTables(spark, data_dir)
    # Volumes read no pass-through column (user, comment, ...), so none is carried.
    current = dedup.latest_rows(RecordChain(tables).valid, carry=[])
    return reports.service_volumes(RecordChain(tables, valid=current).fact)


def _delivery(tables: ExportTables) -> DataFrame:
    return ingest.valid_rows(ingest.flatten_records(tables.value_updates))


def upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current values after merging the later delivery into a current-values table."""
    tables = ExportTables(spark, data_dir)
    run = new_run_dir(spark, "upsert")
    current = incremental.latest_by_month(ingest.ingest(tables.table("data_values")))
    schema = incremental.key_month(current).schema
    incremental.write_current_values(current, f"{run}/current_values", gathered=True)
    write_table(ingest.quarantined(ingest.flatten_records(tables.value_updates)), f"{run}/quarantine/value_updates")
    incremental.merge_delivery(spark, f"{run}/current_values", schema, _delivery(tables))
    return incremental.read_current_values(spark, f"{run}/current_values", schema).select(*dedup.CURRENT_COLUMNS)


def incremental_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month of the later delivery labelled new, changed or unchanged."""
    tables = ExportTables(spark, data_dir)
    return incremental.month_changes(RecordChain(tables).valid, _delivery(tables)).drop("rewrite")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the later delivery into a current-values fact, rewriting changed months only."""
    return incremental_fact_load(spark, ExportTables(spark, data_dir), new_run_dir(spark, "incremental"))


def withdraw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take documents with a corrupt envelope back out of the written current-values fact."""
    tables = ExportTables(spark, data_dir)
    records = ingest.ingest(tables.table("data_values")).unionByName(ingest.ingest(tables.table("value_updates")))
    fact = RecordChain(tables, valid=incremental.latest_by_month(records)).fact
    path = f"{new_run_dir(spark, 'withdrawal')}/fact_current_values"
    write_partitioned(fact, path, [incremental.MONTH], gathered=True)
    faulty = ingest.corrupt_envelope(tables.value_exports).where("corrupt_envelope")
    return withdraw_documents(
        spark, path, fact.schema, records, faulty, lambda rows: RecordChain(tables, valid=rows).fact
    )


def metadata_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact as the previous metadata snapshot described it, then refresh it with the latest."""
    tables = ExportTables(spark, data_dir)
    earlier = earlier_snapshots(tables.metadata_exports)
    fact = _chain_by_month(tables, snapshots=earlier).fact
    path = f"{new_run_dir(spark, 'refresh')}/fact_service_delivery"
    write_fact(fact, path, gathered=True)
    return refresh_metadata(spark, path, fact.schema, earlier, tables.metadata_exports)


# --- metadata drift ---------------------------------------------------------


def metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data elements added, removed or changed between the two latest snapshots."""
    return drift.metadata_drift(ExportTables(spark, data_dir).metadata_exports)


def combo_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option combos added, removed or renamed between the two latest snapshots."""
    return drift.combo_drift(ExportTables(spark, data_dir).metadata_exports)


def metadata_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element UIDs with two or more entries within one snapshot."""
    return drift.metadata_duplicates(ExportTables(spark, data_dir).metadata_exports)


# --- time series ------------------------------------------------------------


def month_over_month_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each element's monthly district total against the previous calendar month."""
    return _published(series.month_over_month(_chain(spark, data_dir).fact), "month_over_month_district")


def rolling_average_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-calendar-month rolling mean of each unit's monthly element totals."""
    return _published(series.rolling_average(_chain(spark, data_dir).fact), "rolling_average_monthly")


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each element's monthly country total against the same month a year before."""
    return series.year_over_year(_chain(spark, data_dir).fact)


def cumulative_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and year-to-date volume per country and health area."""
    return series.year_to_date(_chain(spark, data_dir).fact)


def reporting_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month rolling mean of each country's reporting rate."""
    return series.rate_trend(reports.reporting_rate(_chain(spark, data_dir).fact))


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unit-element totals more than three deviations from their previous twelve months."""
    return series.anomalies(_chain(spark, data_dir).fact)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, anomalies and checked points per element and month."""
    return series.anomaly_summary(series.anomalies(_chain(spark, data_dir).fact))


# --- gaps and tree checks ---------------------------------------------------


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility-months of the observed span with no record at all."""
    c = _chain(spark, data_dir)
    return gaps.missing_reports(c.valid, c.tables.org_units)


def consecutive_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive months a facility sent nothing."""
    c = _chain(spark, data_dir)
    return gaps.consecutive_missing_months(gaps.missing_reports(c.valid, c.tables.org_units))


def first_last_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting unit: first and last month, months reported and rows."""
    return gaps.first_last_report(_chain(spark, data_dir).valid)


def silent_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of the latest snapshot that no record reports."""
    c = _chain(spark, data_dir)
    return gaps.silent_elements(c.tables.metadata_exports, c.valid)


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected elements a country reported no typed value for in one of its months."""
    c = _chain(spark, data_dir)
    return gaps.missing_indicators(c.fact, c.tables.programs)


def program_country_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programmes whose country text names no country of the tree."""
    t = ExportTables(spark, data_dir)
    return gaps.program_country_mismatch(t.programs, t.org_units, t.org_units_rows)


def element_program_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements listed by two or more programmes of one country."""
    return gaps.element_program_overlap(ExportTables(spark, data_dir).programs)


def org_tree_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of the tree whose name, level, path or parent are missing or inconsistent."""
    t = ExportTables(spark, data_dir)
    return hierarchy.org_tree_validation(t.org_units, t.org_units_rows)


def ancestors_from_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's ancestry rebuilt from parent links, compared with its stored path."""
    t = ExportTables(spark, data_dir)
    return hierarchy.ancestors_from_parents(t.org_units, t.org_units_rows)


# --- approximate aggregates -------------------------------------------------


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the reporting lag per country."""
    return approx.lag_quantiles(quality.with_reporting_lag(_chain(spark, data_dir).hierarchy))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the typed values of each element."""
    return approx.value_quantiles(_chain(spark, data_dir).typed)


def approx_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting units per country and month."""
    return approx.reporting_facilities_sketch(_chain(spark, data_dir).fact)


# --- contract, gates, publishing --------------------------------------------


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract report of the fact, written as a table and read back."""
    return _published(checks.contract_report(_chain(spark, data_dir).fact), "contract_report")


def contract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against actual types of the fact's contract columns."""
    return checks.contract_types(_chain(spark, data_dir).fact)


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gates; raises if one fails, else returns the gate rows."""
    c = _chain(spark, data_dir)
    stats = ingest.ingest_stats(
        c.tables.data_values, c.tables.value_exports, c.tables.org_units, c.tables.metadata_exports, c.tables.programs
    ).first()
    gates = checks.quality_gates(spark, stats["quarantined"], stats["exploded_total"], c.fact.count())
    checks.enforce(gates)
    return gates


def fact_round_trip(spark: SparkSession, data_dir: str, health_area: str = "Malaria", year_month: str = "2024-03") -> DataFrame:
    """Write the partitioned fact, then read back one health area and month."""
    fact = _chain(spark, data_dir).fact
    path = f"{new_run_dir(spark, 'fact')}/fact_service_delivery"
    write_fact(fact, path)
    return read_fact(spark, path, fact.schema, health_area=health_area, year_month=year_month)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job into a fresh output folder; returns (dataset, rows)."""
    return build(spark, data_dir, new_run_dir(spark, "warehouse"))


def resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest documents in landing order with committed batches; returns the valid rows."""
    t = ExportTables(spark, data_dir)
    target = new_run_dir(spark, "resumable")
    run_resumable_ingest(spark, t.data_values, t.value_exports, target)
    return committed_rows(spark, target, "valid")


def completeness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month rolling mean of each country's completeness."""
    return series.completeness_trend(reports.country_completeness(_completeness(_chain(spark, data_dir))))


def data_entry_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, reporting units and late share per data-entry user and month."""
    rows = quality.with_quality_flags(quality.with_reporting_lag(_chain(spark, data_dir).valid))
    return quality.data_entry_activity(rows)


def element_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, element and period, the share of the country's facilities that reported it."""
    return reports.element_reporting_rate(_chain(spark, data_dir).fact)


# --- history ----------------------------------------------------------------


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's service volume as it was known at the end of every later month."""
    chain = _chain(spark, data_dir)
    rows = chain.valid.unionByName(_delivery(chain.tables))
    return _published(restate(chain, rows, chain.tables.value_exports), "restatement_history")


def expected_final_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each month's service volume will end once late reports are in."""
    return _published(outlook.expected_final_volumes(restatement_history(spark, data_dir)), "expected_final_volumes")


def dim_data_element_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-element dimension with the time each definition was valid."""
    return _published(drift.definition_history(ExportTables(spark, data_dir).metadata_exports), "dim_data_element_history")


def element_type_drift_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose typed value changes between the two latest snapshots."""
    chain = _chain(spark, data_dir)
    return drift.retyped_values(chain.valid, chain.tables.metadata_exports)


# --- units against their peers and their past -------------------------------


def _unit_totals(chain: RecordChain) -> DataFrame:
    return peers.unit_totals(dedup.latest_rows(chain.valid, carry=[]), chain.elements)


def unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility totals far from those of other facilities for the same element and month."""
    c = _chain(spark, data_dir)
    return peers.unit_outliers(_unit_totals(c), c.tables.org_units, c.tables.org_units_rows)


def filled_service_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volumes per country and element with silent facilities filled in from their own past."""
    c = _chain(spark, data_dir)
    t = c.tables
    filled = peers.filled_volumes(
        _unit_totals(c), reports.additive_elements(t.metadata_exports), t.data_sets, t.data_set_units, t.org_units, t.org_units_rows
    )
    return _published(filled, "filled_service_volumes")


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's volumes for the next three months, and past forecasts beside what came."""
    return _published(outlook.volume_forecast(filled_service_volumes(spark, data_dir)), "volume_forecast")


def public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures per district and country for publication, small counts hidden."""
    c = _chain(spark, data_dir)
    t = c.tables
    shown = release.public_release(_unit_totals(c), reports.additive_elements(t.metadata_exports), t.org_units, t.org_units_rows)
    return _published(shown, "public_release")


# --- reporting forms --------------------------------------------------------


def reporting_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of facility-months whose first record arrived by the deadline of its form."""
    c = _chain(spark, data_dir)
    return forms.reporting_timeliness(c.valid, c.tables.value_exports, c.tables.data_sets, c.tables.data_set_units)


def completion_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports marked complete without values, and reports with values never marked complete."""
    c = _chain(spark, data_dir)
    return forms.completion_mismatches(c.valid, c.tables.data_sets, c.tables.data_set_units, c.tables.data_set_completions)


def _form_rates(t: ExportTables) -> DataFrame:
    return forms.reporting_rates(t.data_sets, t.data_set_units, t.data_set_completions, t.org_units, t.org_units_rows)


def data_set_reporting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting rate and on-time rate of every form, per district and month."""
    return _published(_form_rates(ExportTables(spark, data_dir)), "data_set_reporting_rates")


def district_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, timeliness, unusable values and outliers per district and month."""
    c = _chain(spark, data_dir)
    outliers = peers.unit_outliers(_unit_totals(c), c.tables.org_units, c.tables.org_units_rows)
    card = quality.district_scorecard(c.typed_hierarchy, _form_rates(c.tables), outliers, c.tables.org_units, c.tables.org_units_rows)
    return _published(card, "district_quality_scorecard")
