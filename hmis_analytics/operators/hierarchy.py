"""Geography of reporting units from the organisation tree.

A unit's materialised path ``/country/region/district/facility`` names its
ancestors. Ancestor names are resolved once on the (small) unit dimension,
so the large record side takes one lookup join instead of four.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hmis_analytics.functions.columns import as_column
from hmis_analytics.operators.joins import broadcast_if_small
from hmis_analytics.operators.metadata import org_unit_lookup
from hmis_analytics.session import ensure_checkpoint_dir

# One-based items of the split path that name each ancestor (item 1 is the
# empty text before the leading slash).
PATH_ITEMS = {"country_uid": 2, "region_uid": 3, "district_uid": 4, "path_facility_uid": 5}

GEO_COLUMNS = [
    "country_uid",
    "region_uid",
    "district_uid",
    "facility_uid",
    "country_name",
    "region_name",
    "district_name",
    "facility_name",
    "facility_level",
]


def path_item(path, item: int):
    return F.try_element_at(F.split(as_column(path), "/"), F.lit(item))


def unit_names(org_units: DataFrame) -> DataFrame:
    """``id`` → ``name``, ``level`` (repeats of an id are identical rows)."""
    return org_units.select("id", "name", "level").distinct()


def org_dimension(org_units: DataFrame, org_units_rows: int) -> DataFrame:
    """The org-unit lookup with each unit's path ancestors and their names."""
    names = broadcast_if_small(unit_names(org_units), org_units_rows)
    dim = org_unit_lookup(org_units).select(
        "*", *[path_item("orgUnit_path", i).alias(c) for c, i in PATH_ITEMS.items()]
    )
    for role in ["country", "region", "district"]:
        dim = dim.join(
            names.select(F.col("id").alias(f"{role}_uid"), F.col("name").alias(f"{role}_name")),
            f"{role}_uid",
            "left",
        )
    return dim.join(
        names.select(
            F.col("id").alias("path_facility_uid"),
            F.col("name").alias("path_facility_name"),
            F.col("level").alias("path_facility_level"),
        ),
        "path_facility_uid",
        "left",
    )


def finish_hierarchy(rows: DataFrame) -> DataFrame:
    """Facility columns with fallback to the reporting unit itself.

    Name and level fall back separately, so a district that reports for
    itself is its own facility at level 3.
    """
    return rows.withColumns(
        {
            "facility_uid": F.coalesce("path_facility_uid", "orgUnit_uid"),
            "facility_name": F.coalesce("path_facility_name", "orgUnit_name"),
            "facility_level": F.coalesce("path_facility_level", "orgUnit_level"),
        }
    ).drop("path_facility_uid", "path_facility_name", "path_facility_level")


def dim_org_unit_from_tree(org_units: DataFrame, org_units_rows: int) -> DataFrame:
    """One row per unit of the tree, with parent and ancestor names."""
    names = broadcast_if_small(unit_names(org_units).select("id", "name"), org_units_rows)
    units = org_units.dropDuplicates(["id"]).select(
        F.col("id").alias("orgUnit_uid"),
        F.col("name").alias("orgUnit_name"),
        F.col("level").alias("orgUnit_level"),
        F.col("parent.id").alias("parent_uid"),
        *[path_item("path", PATH_ITEMS[f"{r}_uid"]).alias(f"{r}_uid") for r in ["country", "region", "district"]],
    )
    for role in ["country", "region", "district"]:
        units = units.join(
            names.select(F.col("id").alias(f"{role}_uid"), F.col("name").alias(f"{role}_name")),
            f"{role}_uid",
            "left",
        )
    return units.select(
        "orgUnit_uid", "orgUnit_name", "orgUnit_level", "parent_uid", "country_name", "region_name", "district_name"
    )


def org_tree_validation(org_units: DataFrame, org_units_rows: int) -> DataFrame:
    """Units whose name, level, path or parent are missing or inconsistent."""
    units = org_units.dropDuplicates(["id"]).select(
        "id",
        "name",
        "level",
        "path",
        F.col("parent.id").alias("parent_id"),
        F.split(F.regexp_replace("path", "^/", ""), "/").alias("items"),
    )
    n = F.size("items")
    has_path = F.col("path").isNotNull()
    pid = F.col("parent_id")

    # Ancestor items (all but the last) that name no unit of the tree.
    ids = broadcast_if_small(org_units.select(F.col("id").alias("item")).distinct().withColumn("known", F.lit(True)), org_units_rows)
    ancestors = units.where(has_path & (n > 1)).select(
        "id", F.explode(F.slice("items", 1, n - 1)).alias("item")
    )
    unknown = (
        ancestors.join(ids, "item", "left")
        .groupBy("id")
        .agg(F.max(F.col("known").isNull()).alias("unknown_ancestor"))
    )

    codes = F.array_compact(
        F.array(
            F.when(F.col("name").isNull() | F.regexp_like("name", F.lit(r"\A *\z")), F.lit("no_name")),
            F.when(F.col("level").isNull(), F.lit("no_level")),
            F.when(~has_path, F.lit("no_path")),
            F.when(has_path & F.col("level").isNotNull() & (F.col("level") != n), F.lit("level_mismatch")),
            F.when(has_path & ~F.element_at("items", -1).eqNullSafe(F.col("id")), F.lit("path_not_self")),
            F.when(
                has_path
                & (
                    (pid.isNull() & (n >= 2))
                    | (pid.isNotNull() & (n == 1))
                    | (pid.isNotNull() & (n >= 2) & ~pid.eqNullSafe(F.try_element_at("items", n - 1)))
                ),
                F.lit("parent_mismatch"),
            ),
            F.when(F.coalesce("unknown_ancestor", F.lit(False)), F.lit("unknown_ancestor")),
        )
    )
    return (
        units.join(unknown, "id", "left")
        .select(F.col("id").alias("orgUnit_uid"), F.array_sort(codes).alias("problems"))
        .where(F.size("problems") > 0)
    )


def ancestors_from_parents(org_units: DataFrame, org_units_rows: int) -> DataFrame:
    """Each unit's ancestry by following parent links, compared with its path.

    A breadth-first walk: every round moves all unfinished walks one link up
    with one join against the parent links. Walks finish at a root, at a link
    to an unknown id, or when they revisit a unit; the number of rounds is
    the depth of the deepest walk plus one. Each round's state is
    checkpointed to keep the lineage short.
    """
    spark = org_units.sparkSession
    ensure_checkpoint_dir(spark)
    units = org_units.dropDuplicates(["id"]).select("id", F.col("parent.id").alias("parent_id"), "path")
    links = broadcast_if_small(
        units.select(F.col("id").alias("cur"), "parent_id").withColumn("found", F.lit(True)), org_units_rows
    )
    state = units.select(
        F.col("id").alias("unit"), F.col("id").alias("cur"), F.array("id").alias("chain_up"), F.lit(0).alias("depth")
    )
    finished: list[DataFrame] = []
    while True:
        step = state.join(links, "cur", "left")
        found = F.coalesce("found", F.lit(False))
        parent = F.col("parent_id")
        ended = step.where(~found | parent.isNull() | F.array_contains("chain_up", parent)).select(
            "unit",
            (found & parent.isNull()).alias("ok"),
            "cur",
            "chain_up",
            "depth",
        )
        finished.append(ended.checkpoint())
        state = (
            step.where(found & parent.isNotNull() & ~F.array_contains("chain_up", parent))
            .select(
                "unit",
                parent.alias("cur"),
                F.concat("chain_up", F.array(parent)).alias("chain_up"),
                (F.col("depth") + 1).alias("depth"),
            )
            .checkpoint()
        )
        if state.isEmpty():
            break
    walks = finished[0]
    for part in finished[1:]:
        walks = walks.unionByName(part)
    ok = F.col("ok")
    chain = F.concat(F.lit("/"), F.array_join(F.reverse("chain_up"), "/"))
    result = walks.select(
        F.col("unit").alias("orgUnit_uid"),
        F.when(ok, F.col("cur")).alias("root_uid"),
        F.when(ok, F.col("depth")).cast("int").alias("depth"),
        F.when(ok, chain).alias("chain"),
        (~ok).alias("broken"),
    )
    paths = units.select(F.col("id").alias("orgUnit_uid"), "path")
    return result.join(paths, "orgUnit_uid", "left").select(
        "orgUnit_uid",
        "root_uid",
        "depth",
        "chain",
        "broken",
        F.coalesce(F.col("chain") == F.col("path"), F.lit(False)).alias("matches_path"),
    )
