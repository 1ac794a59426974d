"""Streaming ingest and streaming reports over a landing folder.

Export documents land as Parquet files of records in a landing folder; the
file source picks them up in landing (modification-time) order. Each job
keeps its progress and state in a checkpoint folder under its target, so a
stopped job restarts where it left off.

Sinks are idempotent per micro-batch: every batch writes to
``batch_id=<n>`` folders with overwrite, so a batch replayed after a crash
replaces its own earlier output instead of adding to it. Aggregating jobs
run in update mode without a watermark (late documents must still update
their months) and write only the groups a batch changed; the current table
is the newest row of each group over all batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from hmis_analytics.functions import year_month_label
from hmis_analytics.operators import ingest, quality
from hmis_analytics.plans.chain import RecordChain
from hmis_analytics.session import settings
from hmis_analytics.sources.sinks import staged
from hmis_analytics.sources.tables import DATA_VALUES_SCHEMA, ExportTables


PARTITIONS_CONF = "spark.sql.shuffle.partitions"

#: Parts of a stream's state for each core. Every batch opens and commits all of them, however few rows it has.
STATE_PARTS_PER_CORE = 4


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 8) -> DataFrame:
    """The landing folder as a stream of record rows with the fixed schema.

    Without ``files_per_batch`` a micro-batch takes every file that has landed.
    """
    reader = spark.readStream.schema(DATA_VALUES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def valid_rows_stream(spark: SparkSession, landing_dir: str, target: str, files_per_batch: int | None = 8) -> None:
    """Append valid rows to ``target/valid`` and the rest to ``target/quarantine``.

    Runs until every landed file is processed (``availableNow``).
    """
    rows = ingest.flatten_records(read_landing(spark, landing_dir, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(ingest.valid_rows(batch), f"{target}/valid", batch_id)
        _write_batch(ingest.quarantined(batch), f"{target}/quarantine", batch_id)

    query = (
        rows.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def appended_rows(spark: SparkSession, target: str, table: str = "valid") -> DataFrame:
    schema = StructType(ingest.ROW_SCHEMA.fields + [StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(f"{target}/{table}").select(*ingest.ROW_COLUMNS)


def _stream_chain(
    spark: SparkSession, data_dir: str, landing_dir: str, target: str, files_per_batch: int | None
) -> RecordChain:
    """The record chain over landed records.

    Every micro-batch joins the lookups anew, so a run works them out once
    and keeps them under ``target``.
    """
    tables = ExportTables(spark, data_dir)
    valid = ingest.valid_rows(ingest.flatten_records(read_landing(spark, landing_dir, files_per_batch)))
    chain = RecordChain(tables, valid=valid)
    folder = f"{target}/lookups/{uuid.uuid4().hex}"
    chain.elements = staged(chain.elements, "elements", folder)
    chain.combos = staged(chain.combos, "combos", folder)
    chain.org_dim = staged(chain.org_dim, "org_units", folder)
    return chain


def _state_parts(spark: SparkSession) -> int:
    return min(int(spark.conf.get(PARTITIONS_CONF)), STATE_PARTS_PER_CORE * spark.sparkContext.defaultParallelism)


def _upsert_stream(aggregated: DataFrame, target: str, finish) -> None:
    """Keep the groups of ``aggregated`` current; a restarted stream keeps its first run's number of state parts."""
    spark = aggregated.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(finish(batch), f"{target}/updates", batch_id)

    with settings(spark, {PARTITIONS_CONF: _state_parts(spark)}):
        query = (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(sink)
            .option("checkpointLocation", f"{target}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    _run(query)


def current_groups(spark: SparkSession, target: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest update of each group over all committed batches."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    updates = spark.read.schema(full).parquet(f"{target}/updates")
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


LATE_KEYS = ["country_name", "year_month"]

LATE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in LATE_KEYS]
    + [StructField("rows", LongType()), StructField("late_rows", LongType())]
)

COMPLETENESS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in quality.COMPLETENESS_KEYS]
    + [
        StructField("reported_count", LongType()),
        StructField("reported_set", ArrayType(StringType())),
        StructField("country", StringType()),
        StructField("expected_indicators", LongType()),
        StructField("completeness_percent", DoubleType()),
    ]
)


def late_reports_stream(
    spark: SparkSession, data_dir: str, landing_dir: str, target: str, files_per_batch: int | None = 8
) -> None:
    """Running late and total record counts per country and month."""
    chain = _stream_chain(spark, data_dir, landing_dir, target, files_per_batch)
    counts = (
        chain.flagged_hierarchy.withColumn("year_month", year_month_label("period_start"))
        .groupBy(*LATE_KEYS)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_late_reported").alias("late_rows"))
    )
    _upsert_stream(counts, target, lambda b: b)


def facility_completeness_stream(
    spark: SparkSession, data_dir: str, landing_dir: str, target: str, files_per_batch: int | None = 8
) -> None:
    """Facility completeness kept current as documents land."""
    chain = _stream_chain(spark, data_dir, landing_dir, target, files_per_batch)
    groups = (
        chain.typed_hierarchy.where(F.col("typed_value").isNotNull())
        .groupBy(*quality.COMPLETENESS_KEYS)
        .agg(
            F.count(F.lit(1)).alias("reported_count"),
            F.collect_set("dataElement_uid").alias("reported_set"),
        )
    )
    programs = chain.tables.programs

    def finish(batch: DataFrame) -> DataFrame:
        return quality.with_expected_indicators(batch.withColumn("reported_set", F.sort_array("reported_set")), programs)

    _upsert_stream(groups, target, finish)


def current_late_reports(spark: SparkSession, target: str) -> DataFrame:
    return current_groups(spark, target, LATE_SCHEMA, LATE_KEYS)


def current_facility_completeness(spark: SparkSession, target: str) -> DataFrame:
    return current_groups(spark, target, COMPLETENESS_SCHEMA, quality.COMPLETENESS_KEYS)
