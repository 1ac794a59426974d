"""Ingest: observation records to valid rows and a quarantine.

The records arrive flat, one row per record of an export document. A record
is valid when its element, period and org unit are present; empty text is
present. Valid rows and quarantine are two filters of the same scan, which
together give back every input row (no ``exceptAll``, no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from hmis_analytics.functions import followup_flag
from hmis_analytics.functions.calendar import parse_update_time

REQUIRED_KEYS = ["dataElement_uid", "period", "orgUnit_uid"]

ROW_COLUMNS = [
    "export_id",
    "dataElement_uid",
    "period",
    "orgUnit_uid",
    "categoryOptionCombo_uid",
    "attributeOptionCombo_uid",
    "raw_value",
    "storedBy",
    "created",
    "lastUpdated",
    "comment",
    "followup",
]

# Schema of a valid (or quarantined) row.
ROW_SCHEMA = StructType(
    [StructField("export_id", LongType())]
    + [StructField(c, StringType()) for c in ROW_COLUMNS[1:-1]]
    + [StructField("followup", BooleanType())]
)

# The five parts that identify one observation.
OBSERVATION_KEY = [
    "dataElement_uid",
    "period",
    "orgUnit_uid",
    "categoryOptionCombo_uid",
    "attributeOptionCombo_uid",
]


def flatten_records(records: DataFrame) -> DataFrame:
    """Rename export fields to warehouse columns; text is kept unchanged."""
    return records.select(
        F.col("export_id"),
        F.col("dataElement").alias("dataElement_uid"),
        F.col("period"),
        F.col("orgUnit").alias("orgUnit_uid"),
        F.col("categoryOptionCombo").alias("categoryOptionCombo_uid"),
        F.col("attributeOptionCombo").alias("attributeOptionCombo_uid"),
        F.col("value").alias("raw_value"),
        F.col("storedBy"),
        F.col("created"),
        F.col("lastUpdated"),
        F.col("comment"),
        followup_flag("followup").alias("followup"),
    )


def missing_key(required: list[str] = REQUIRED_KEYS):
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def valid_rows(rows: DataFrame, required: list[str] = REQUIRED_KEYS) -> DataFrame:
    """Rows whose required key parts are all non-NULL; repeats are kept."""
    return rows.where(~missing_key(required))


def quarantined(rows: DataFrame, required: list[str] = REQUIRED_KEYS) -> DataFrame:
    """Rows with a NULL required key part."""
    return rows.where(missing_key(required))


def ingest(records: DataFrame) -> DataFrame:
    """Valid rows of a landed record table."""
    return valid_rows(flatten_records(records))


def latest_snapshot(metadata_exports: DataFrame) -> DataFrame:
    """The metadata snapshot with the greatest ``snapshot_id`` (one row)."""
    return metadata_exports.orderBy(F.col("snapshot_id").desc()).limit(1)


def ingest_stats(
    records: DataFrame,
    value_exports: DataFrame,
    org_units: DataFrame,
    metadata_exports: DataFrame,
    programs: DataFrame,
) -> DataFrame:
    """One row of ingest counts; every repeated row counts.

    All inputs are tagged and unioned into one narrow stream, so a single
    global aggregate (partial counts per task) computes every figure.
    """

    def tagged(df: DataFrame, source: str, bad=None, elements=None, combos=None) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            (bad if bad is not None else F.lit(False)).alias("bad"),
            (elements if elements is not None else F.lit(0)).cast("long").alias("elements"),
            (combos if combos is not None else F.lit(0)).cast("long").alias("combos"),
        )

    snapshot = latest_snapshot(metadata_exports)
    stream = (
        tagged(flatten_records(records), "record", bad=missing_key())
        .unionByName(tagged(value_exports, "export"))
        .unionByName(tagged(org_units, "org_unit"))
        .unionByName(tagged(programs, "program"))
        .unionByName(
            tagged(
                snapshot,
                "snapshot",
                elements=F.coalesce(F.size("dataElements"), F.lit(0)),
                combos=F.coalesce(F.size("categoryOptionCombos"), F.lit(0)),
            )
        )
    )
    src = F.col("source")
    return stream.agg(
        F.count_if(src == "record").alias("exploded_total"),
        F.count_if((src == "record") & F.col("bad")).alias("quarantined"),
        F.count_if((src == "record") & ~F.col("bad")).alias("valid"),
        F.count_if(src == "export").alias("export_documents"),
        F.coalesce(F.sum(F.when(src == "snapshot", F.col("elements"))), F.lit(0)).cast("long").alias("data_elements"),
        F.coalesce(F.sum(F.when(src == "snapshot", F.col("combos"))), F.lit(0)).cast("long").alias("category_option_combos"),
        F.count_if(src == "org_unit").alias("org_units"),
        F.count_if(src == "program").alias("programs"),
    )


def corrupt_envelope(value_exports: DataFrame) -> DataFrame:
    return value_exports.select(
        "export_id",
        "received_at",
        (
            F.col("responseType").isNull()
            | F.col("exportDate").isNull()
            | parse_update_time("exportDate").isNull()
        ).alias("corrupt_envelope"),
    )


def export_document_stats(value_exports: DataFrame, *record_tables: DataFrame) -> DataFrame:
    """Per export document: records carried, records quarantined, corrupt envelope."""
    records = None
    for t in record_tables:
        part = flatten_records(t).select("export_id", missing_key().alias("bad"))
        records = part if records is None else records.unionByName(part)
    per_doc = records.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("bad").alias("quarantined")
    )
    return corrupt_envelope(value_exports).join(per_doc, "export_id", "left").select(
        "export_id",
        "received_at",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
        "corrupt_envelope",
    )
