"""Metadata drift between snapshots, and duplicate UIDs within one.

Snapshots are few and small (they do not grow with the data); the
comparison is a full outer join of per-UID value sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hmis_analytics.functions import typed_value
from hmis_analytics.operators.joins import bounded
from hmis_analytics.operators.metadata import element_entries

# Element fields compared between snapshots, in output order.
ELEMENT_FIELDS = [
    "aggregationType",
    "categoryCombo",
    "code",
    "dataElementGroups",
    "domainType",
    "name",
    "shortName",
    "valueType",
    "zeroIsSignificant",
]


def two_latest(metadata_exports: DataFrame) -> DataFrame:
    """The two latest snapshots, tagged ``new`` and ``old``.

    Only the two greatest snapshot ids are taken to the driver.
    """
    ids = [r[0] for r in metadata_exports.select("snapshot_id").orderBy(F.col("snapshot_id").desc()).limit(2).collect()]
    newest = ids[0] if ids else None
    return (
        metadata_exports.where(F.col("snapshot_id").isin(ids))
        .select("snapshot_id", "dataElements", "categoryOptionCombos")
        .withColumn("side", F.when(F.col("snapshot_id") == F.lit(newest), "new").otherwise("old"))
    )


def _field_value(field: str):
    if field == "categoryCombo":
        return F.col("e.categoryCombo.id")
    if field == "dataElementGroups":
        return F.array_sort(F.array_distinct(F.transform("e.dataElementGroups", lambda g: g["id"])))
    return F.col(f"e.{field}")


def _value_sets(entries: DataFrame, key: str, fields: list[str]) -> DataFrame:
    # A value is wrapped in a struct so that NULL is kept as a set member.
    return entries.groupBy(key).agg(
        *[F.array_sort(F.collect_set(F.struct(F.col(f).alias("v")))).alias(f) for f in fields]
    )


def _diff(old: DataFrame, new: DataFrame, key: str, fields: list[str]) -> DataFrame:
    o = old.select(F.col(key).alias("_k"), *[F.col(f).alias(f"o_{f}") for f in fields], F.lit(True).alias("_in_old"))
    n = new.select(F.col(key).alias("_k2"), *[F.col(f).alias(f"n_{f}") for f in fields], F.lit(True).alias("_in_new"))
    joined = o.join(n, o["_k"].eqNullSafe(n["_k2"]), "full_outer")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"o_{f}").eqNullSafe(F.col(f"n_{f}")), F.lit(f)) for f in fields])
    )
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    change = F.when(in_old & in_new, "changed").when(in_new, "added").otherwise("removed")
    return joined.select(
        F.coalesce("_k", "_k2").alias(key),
        change.alias("change"),
        F.when(in_old & in_new, F.array_sort(changed)).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        *[F.col(f"o_{f}") for f in fields],
        *[F.col(f"n_{f}") for f in fields],
    ).where((F.col("change") != "changed") | (F.size("changed_fields") > 0))


def metadata_drift(metadata_exports: DataFrame) -> DataFrame:
    """Elements added, removed or changed (with the changed fields) between the two latest snapshots."""
    snaps = F.broadcast(two_latest(metadata_exports))
    entries = snaps.select("side", F.explode("dataElements").alias("e")).select(
        "side", F.col("e.id").alias("dataElement_uid"), *[_field_value(f).alias(f) for f in ELEMENT_FIELDS]
    )
    old = _value_sets(entries.where(F.col("side") == "old"), "dataElement_uid", ELEMENT_FIELDS)
    new = _value_sets(entries.where(F.col("side") == "new"), "dataElement_uid", ELEMENT_FIELDS)
    return _diff(old, new, "dataElement_uid", ELEMENT_FIELDS).select("dataElement_uid", "change", "changed_fields")


def combo_drift(metadata_exports: DataFrame) -> DataFrame:
    """Option combos added, removed or renamed between the two latest snapshots."""
    snaps = F.broadcast(two_latest(metadata_exports))
    entries = snaps.select("side", F.explode("categoryOptionCombos").alias("c")).select(
        "side", F.col("c.id").alias("categoryOptionCombo_uid"), F.col("c.name").alias("name")
    )
    old = _value_sets(entries.where(F.col("side") == "old"), "categoryOptionCombo_uid", ["name"])
    new = _value_sets(entries.where(F.col("side") == "new"), "categoryOptionCombo_uid", ["name"])

    def single(names):
        return F.when(F.size(names) == 1, F.element_at(names, 1)["v"])

    return _diff(old, new, "categoryOptionCombo_uid", ["name"]).select(
        "categoryOptionCombo_uid",
        "change",
        single(F.col("o_name")).alias("old_name"),
        single(F.col("n_name")).alias("new_name"),
    )


def metadata_duplicates(metadata_exports: DataFrame) -> DataFrame:
    """Element UIDs with two or more entries within one snapshot."""
    entries = metadata_exports.select("snapshot_id", F.explode("dataElements").alias("e"))
    return (
        entries.groupBy("snapshot_id", F.col("e.id").alias("dataElement_uid"))
        .agg(F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_set("e.name")).alias("names"))
        .where(F.col("entries") >= 2)
    )


def definition_history(metadata_exports: DataFrame) -> DataFrame:
    """Each element definition and when it was valid, over all snapshots.

    A definition is a distinct (UID, name, value type). It has one row per
    unbroken run of successive snapshots that hold it, so one that vanishes
    and returns has two. Snapshots are few: their order is one small window.
    """
    order = Window.orderBy("snapshot_id")
    snapshots = metadata_exports.select(
        "snapshot_id",
        "date",
        F.row_number().over(order).alias("place"),
        F.lead("date").over(order).alias("next_date"),
        F.lead("snapshot_id").over(order).isNull().alias("latest"),
    )
    definition = {"dataElement_uid": "id", "dataElement_name": "name", "valueType": "valueType"}
    held = element_entries(metadata_exports, latest_only=False)
    held = held.select("snapshot_id", *(F.col(c).alias(name) for name, c in definition.items())).distinct()
    # Within a run, the place among all snapshots and the place among the definition's own grow together.
    own = F.row_number().over(Window.partitionBy(*definition).orderBy("place"))
    runs = held.join(bounded(snapshots), "snapshot_id").withColumn("run", F.col("place") - own)
    end = F.max_by(F.struct("next_date", "latest"), "place")
    return (
        runs.groupBy(*definition, "run")
        .agg(F.min("snapshot_id").alias("first_snapshot_id"), F.min_by("date", "place").alias("valid_from"), end.alias("end"))
        .select(
            *definition, "first_snapshot_id", "valid_from", F.col("end.next_date").alias("valid_to"), F.col("end.latest").alias("is_current")
        )
    )


def retyped_values(rows: DataFrame, metadata_exports: DataFrame) -> DataFrame:
    """Records that read differently under the two latest snapshots, because their element was retyped.

    Elements with several value types in one snapshot are left out, since
    their records have no single reading to compare.
    """
    entries = two_latest(metadata_exports).select("side", F.inline("dataElements"))
    # A struct keeps NULL as a value of its own.
    sides = entries.groupBy(F.col("id").alias("dataElement_uid")).agg(
        *(F.collect_set(F.when(F.col("side") == side, F.struct("valueType"))).alias(side) for side in ("old", "new"))
    )
    retyped = sides.where((F.size("old") == 1) & (F.size("new") == 1)).select(
        "dataElement_uid", *(F.col(side)[0]["valueType"].alias(f"{side}_valueType") for side in ("old", "new"))
    )
    retyped = retyped.where(~F.col("old_valueType").eqNullSafe(F.col("new_valueType")))
    read = rows.join(bounded(retyped), "dataElement_uid").withColumns(
        {f"{side}_typed_value": typed_value("raw_value", f"{side}_valueType") for side in ("old", "new")}
    )
    return read.where(~F.col("old_typed_value").eqNullSafe(F.col("new_typed_value"))).select(
        "export_id",
        "dataElement_uid",
        "period",
        "orgUnit_uid",
        "categoryOptionCombo_uid",
        "attributeOptionCombo_uid",
        "raw_value",
        "old_valueType",
        "new_valueType",
        "old_typed_value",
        "new_typed_value",
    )
