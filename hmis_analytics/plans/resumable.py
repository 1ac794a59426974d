"""Resumable ingest of export documents in landing order.

Pending documents are taken in landing order (``received_at``, then
``export_id``) in a few batches. Each batch writes the ids of its documents,
their valid rows and their quarantine under ``batch=<n>``, then commits a
marker. A restarted run takes the documents that no committed batch holds, so
documents that land after a finished run are taken by the next one. Replaying
a batch rewrites the same folders, and readers see only committed batches, so
a stop at any moment loses and repeats nothing.

Records whose document has no envelope come last; an envelope that lands later
does not take them again. Records without a document id count as one document.

Every batch reads the records once. By default the pending documents are split
into ``BATCHES`` equal parts, so the number of reads does not grow with them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hmis_analytics.operators import ingest
from hmis_analytics.sources.sinks import write_table

BATCHES = 4

COMMIT_SCHEMA = StructType([StructField("batch", LongType())])
DOCUMENT_SCHEMA = StructType([StructField("export_id", LongType()), StructField("batch", LongType())])


def _commits(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the committed batches, in order."""
    try:
        return sorted(r["batch"] for r in spark.read.schema(COMMIT_SCHEMA).json(f"{target}/commits/*").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _taken(spark: SparkSession, target: str, committed: list[int]) -> DataFrame:
    """Ids of the documents in committed batches."""
    if not committed:
        return spark.createDataFrame([], DOCUMENT_SCHEMA).select(F.col("export_id").alias("_taken"))
    documents = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{target}/documents")
    return documents.where(F.col("batch").isin(committed)).select(F.col("export_id").alias("_taken"))


def _write_batch(spark: SparkSession, records: DataFrame, ids: DataFrame, target: str, batch: int) -> None:
    """Write the ids first, so that the rows written belong to exactly these documents, and commit last."""
    path = f"{target}/documents/batch={batch}"
    write_table(ids.select("export_id"), path)
    stored = spark.read.schema(DOCUMENT_SCHEMA).parquet(path).select(F.col("export_id").alias("_own"))
    rows = ingest.flatten_records(records.join(stored, F.col("export_id").eqNullSafe(F.col("_own")), "left_semi"))
    write_table(ingest.valid_rows(rows), f"{target}/valid/batch={batch}")
    write_table(ingest.quarantined(rows), f"{target}/quarantine/batch={batch}")
    marker = spark.createDataFrame([(batch,)], COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").json(f"{target}/commits/batch-{batch:09d}")


def resumable_ingest(
    spark: SparkSession,
    records: DataFrame,
    exports: DataFrame,
    target: str,
    docs_per_batch: int | None = None,
    max_batches: int | None = None,
) -> bool:
    """Run (or resume) the ingest into ``target``; True once every document is committed.

    ``max_batches`` stops the run after that many batches, as an operator
    stop would.
    """
    envelopes = exports.where("export_id is not null").groupBy("export_id").agg(F.min("received_at").alias("received_at"))
    committed = _commits(spark, target)
    ran = 0
    while max_batches is None or ran < max_batches:
        batch = committed[-1] + 1 if committed else 0
        new = F.col("export_id").eqNullSafe(F.col("_taken"))
        pending = envelopes.join(_taken(spark, target, committed), new, "left_anti")
        if docs_per_batch is None:
            docs_per_batch = max(1, -(-pending.count() // BATCHES))
        ids = pending.orderBy("received_at", "export_id").limit(docs_per_batch)
        if ids.isEmpty():
            ids = records.select("export_id").distinct().join(_taken(spark, target, committed), new, "left_anti")
            if not committed or not ids.isEmpty():
                _write_batch(spark, records, ids, target, batch)
            return True
        _write_batch(spark, records, ids, target, batch)
        committed.append(batch)
        ran += 1
    return False


def committed_rows(spark: SparkSession, target: str, table: str = "valid") -> DataFrame:
    """Rows of committed batches only (``valid`` or ``quarantine``)."""
    schema = StructType(ingest.ROW_SCHEMA.fields + [StructField("batch", LongType())])
    return (
        spark.read.schema(schema)
        .parquet(f"{target}/{table}")
        .where(F.col("batch").isin(_commits(spark, target)))
        .select(*ingest.ROW_COLUMNS)
    )
