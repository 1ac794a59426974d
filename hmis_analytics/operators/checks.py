"""Data contract of the fact and run gates, as queryable report rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class ContractColumn:
    name: str
    type: str
    nullable: bool = False


# The fact's contract, in order: column, declared type, nullability.
FACT_CONTRACT = [
    ContractColumn("dataElement_uid", "string"),
    ContractColumn("dataElement_name", "string"),
    ContractColumn("orgUnit_uid", "string"),
    ContractColumn("facility_uid", "string"),
    ContractColumn("period", "string"),
    ContractColumn("year_month", "string"),
    ContractColumn("typed_value", "double", nullable=True),
    ContractColumn("is_late_reported", "boolean"),
]

REPORT_SCHEMA = StructType(
    [
        StructField("check", StringType()),
        StructField("column", StringType()),
        StructField("violations", LongType()),
        StructField("passed", BooleanType()),
    ]
)

TYPES_SCHEMA = StructType(
    [
        StructField("column", StringType()),
        StructField("declared_type", StringType()),
        StructField("actual_type", StringType()),
        StructField("passed", BooleanType()),
    ]
)

GATES_SCHEMA = StructType(
    [
        StructField("gate", StringType()),
        StructField("value", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("passed", BooleanType()),
    ]
)


def contract_report(df: DataFrame, contract: list[ContractColumn] = FACT_CONTRACT) -> DataFrame:
    """Presence of every contract column and NULL counts of non-nullable ones.

    All NULL counts come from one aggregate pass over ``df``.
    """
    present = set(df.columns)
    checked = [c.name for c in contract if not c.nullable and c.name in present]
    counts = (
        df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in checked]).first().asDict()
        if checked
        else {}
    )
    rows = [("present", c.name, 0 if c.name in present else 1) for c in contract]
    rows += [
        ("not_null", c.name, int(counts[c.name]) if c.name in present else None)
        for c in contract
        if not c.nullable
    ]
    # An absent column has unknown violations, so its NULL check has no verdict.
    return df.sparkSession.createDataFrame(
        [(k, c, v, None if v is None else v == 0) for k, c, v in rows], REPORT_SCHEMA
    )


def contract_types(df: DataFrame, contract: list[ContractColumn] = FACT_CONTRACT) -> DataFrame:
    """Declared against actual type of each contract column."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(c.name, c.type, actual.get(c.name), actual.get(c.name) == c.type) for c in contract]
    return df.sparkSession.createDataFrame(rows, TYPES_SCHEMA)


def quality_gates(
    spark: SparkSession, quarantined: int, total: int, fact_rows: int, max_quarantine_rate: float = 0.10
) -> DataFrame:
    """Quarantine-rate and non-empty-fact gates."""
    rate = quarantined / max(1, total)
    rows = [
        ("quarantine_rate", float(rate), max_quarantine_rate, rate <= max_quarantine_rate),
        ("fact_non_empty", float(fact_rows), 1.0, fact_rows >= 1),
    ]
    return spark.createDataFrame(rows, GATES_SCHEMA)


class GateFailure(RuntimeError):
    """A run gate or contract check failed."""


def enforce(report: DataFrame, what: str = "gate") -> None:
    """Raise :class:`GateFailure` if any report row did not pass."""
    failed = [r.asDict() for r in report.where(~F.coalesce(F.col("passed"), F.lit(False))).collect()]
    if failed:
        raise GateFailure(f"failed {what}s: {failed}")
