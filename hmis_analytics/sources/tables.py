"""Fixed schemas of the landed export tables.

Every table is read with an explicit schema, never inferred, so a drifting
export fails loudly at the scan instead of silently changing types
downstream. Column pruning and filters reach the Parquet scan as usual.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


REF = StructType(_strings("id", "name"))

# One row per observation record, exactly as it arrived; all text but the id.
DATA_VALUES_SCHEMA = StructType(
    [StructField("export_id", LongType())]
    + _strings(
        "dataElement",
        "period",
        "orgUnit",
        "categoryOptionCombo",
        "attributeOptionCombo",
        "value",
        "storedBy",
        "created",
        "lastUpdated",
        "comment",
        "followup",
    )
)

# One row per export document (envelope) of data_values or value_updates.
VALUE_EXPORTS_SCHEMA = StructType(
    [StructField("export_id", LongType())]
    + _strings("responseType", "version", "exportDate", "date")
    + [StructField("received_at", TimestampType())]
)

ORG_UNITS_SCHEMA = StructType(
    _strings("id", "name", "shortName", "code")
    + [
        StructField("level", IntegerType()),
        StructField("path", StringType()),
        StructField("parent", REF),
        StructField("groups", ArrayType(REF)),
    ]
    + _strings("created", "lastUpdated")
)

DATA_ELEMENT_ENTRY = StructType(
    _strings("id", "name", "shortName", "code", "valueType", "domainType", "aggregationType")
    + [
        StructField("zeroIsSignificant", BooleanType()),
        StructField("categoryCombo", REF),
        StructField("dataElementGroups", ArrayType(REF)),
    ]
    + _strings("created", "lastUpdated")
)

COMBO_ENTRY = StructType(_strings("id", "name", "created", "lastUpdated"))

METADATA_EXPORTS_SCHEMA = StructType(
    [StructField("snapshot_id", LongType())]
    + _strings("date", "version")
    + [
        StructField("dataElements", ArrayType(DATA_ELEMENT_ENTRY)),
        StructField("categoryOptionCombos", ArrayType(COMBO_ENTRY)),
    ]
)

PROGRAMS_SCHEMA = StructType(
    _strings("id", "name", "shortName", "healthArea", "country", "reportingFrequency")
    + [StructField("dataElements", ArrayType(StringType()))]
    + _strings("created", "lastUpdated")
)

# The reporting forms, which units must send them, and when a unit marked one complete.
DATA_SETS_SCHEMA = StructType(
    _strings("id", "name", "program")
    + [StructField("timelyDays", IntegerType()), StructField("dataElements", ArrayType(StringType()))]
)
DATA_SET_UNITS_SCHEMA = StructType(_strings("orgUnit", "dataSet"))
DATA_SET_COMPLETIONS_SCHEMA = StructType(
    [StructField("completion_id", LongType())] + _strings("dataSet", "period", "orgUnit", "date", "storedBy")
)

SCHEMAS = {
    "data_values": DATA_VALUES_SCHEMA,
    "value_updates": DATA_VALUES_SCHEMA,
    "value_exports": VALUE_EXPORTS_SCHEMA,
    "org_units": ORG_UNITS_SCHEMA,
    "metadata_exports": METADATA_EXPORTS_SCHEMA,
    "programs": PROGRAMS_SCHEMA,
    "data_sets": DATA_SETS_SCHEMA,
    "data_set_units": DATA_SET_UNITS_SCHEMA,
    "data_set_completions": DATA_SET_COMPLETIONS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one export table under ``base_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one split per core.

    A landed table with fewer splits than the cluster has cores (one large
    row group, say) would run the whole record chain in a few tasks. Only
    then are the rows dealt round-robin over the cores; a table that
    already has enough splits is left as it is, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class ExportTables:
    """The export tables of one landing folder, read lazily.

    ``org_units_rows`` is the row count of the organisation tree, taken from
    Parquet footers; it bounds every org-unit lookup and decides whether a
    lookup may be broadcast.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def data_values(self) -> DataFrame:
        return spread(self.table("data_values"))

    @property
    def value_updates(self) -> DataFrame:
        return spread(self.table("value_updates"))

    @property
    def value_exports(self) -> DataFrame:
        return self.table("value_exports")

    @property
    def org_units(self) -> DataFrame:
        return self.table("org_units")

    @property
    def metadata_exports(self) -> DataFrame:
        return self.table("metadata_exports")

    @property
    def programs(self) -> DataFrame:
        return self.table("programs")

    @property
    def data_sets(self) -> DataFrame:
        return self.table("data_sets")

    @property
    def data_set_units(self) -> DataFrame:
        return self.table("data_set_units")

    @property
    def data_set_completions(self) -> DataFrame:
        return self.table("data_set_completions")

    @cached_property
    def org_units_rows(self) -> int:
        return self.org_units.count()
