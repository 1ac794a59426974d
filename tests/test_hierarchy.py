"""Organisation-tree operators on a small tree built here, with broken links."""

from __future__ import annotations

from hmis_analytics.operators import hierarchy
from hmis_analytics.sources.tables import ORG_UNITS_SCHEMA


def unit(uid, name, level, path, parent=None):
    return (uid, name, None, None, level, path, (parent, None) if parent else None, None, None, None)


TREE = [
    unit("K", "Country", 1, "/K"),
    unit("R", "Region", 2, "/K/R", "K"),
    unit("D", "District", 3, "/K/R/D", "R"),
    unit("F", "Clinic", 4, "/K/R/D/F", "D"),
    unit("F", "Clinic", 4, "/K/R/D/F", "D"),
    unit("S", "  ", 4, "/K/R/S", "R"),
    unit("X", "Orphan", 4, "/K/R/Q/X", "Q"),
    unit("A", "Loop a", 2, "/A", "B"),
    unit("B", "Loop b", 2, "/B", "A"),
    unit("M", "Self", None, None, "M"),
]


def test_ancestry_walk_detects_cycles_and_missing_links(spark):
    org = spark.createDataFrame(TREE, ORG_UNITS_SCHEMA)
    got = {r["orgUnit_uid"]: r for r in hierarchy.ancestors_from_parents(org, 10).collect()}
    assert len(got) == 9
    assert (got["F"]["root_uid"], got["F"]["depth"], got["F"]["chain"], got["F"]["matches_path"]) == ("K", 3, "/K/R/D/F", True)
    assert (got["K"]["depth"], got["K"]["chain"], got["K"]["broken"]) == (0, "/K", False)
    assert (got["S"]["chain"], got["S"]["matches_path"]) == ("/K/R/S", True)
    for broken in ["X", "A", "B", "M"]:
        assert got[broken]["broken"] and got[broken]["root_uid"] is None and not got[broken]["matches_path"]


def test_tree_validation_codes(spark):
    org = spark.createDataFrame(TREE, ORG_UNITS_SCHEMA)
    got = {r["orgUnit_uid"]: r["problems"] for r in hierarchy.org_tree_validation(org, 10).collect()}
    assert "F" not in got and "K" not in got
    assert got["S"] == ["level_mismatch", "no_name"]
    assert got["X"] == ["unknown_ancestor"]
    assert got["A"] == ["level_mismatch", "parent_mismatch"]
    assert got["M"] == ["no_level", "no_path"]


def test_district_reporting_for_itself_is_its_own_facility(spark):
    org = spark.createDataFrame(TREE, ORG_UNITS_SCHEMA)
    dim = hierarchy.org_dimension(org, 10)
    rows = spark.createDataFrame([("D",), ("S",), ("nope",)], "orgUnit_uid string").join(dim, "orgUnit_uid", "left")
    got = {r["orgUnit_uid"]: r for r in hierarchy.finish_hierarchy(rows).collect()}
    assert (got["D"]["facility_uid"], got["D"]["facility_name"], got["D"]["facility_level"]) == ("D", "District", 3)
    assert (got["D"]["country_name"], got["D"]["region_name"], got["D"]["district_name"]) == ("Country", "Region", "District")
    assert (got["S"]["district_uid"], got["S"]["district_name"], got["S"]["facility_uid"]) == ("S", "  ", "S")
    assert got["nope"]["country_name"] is None and got["nope"]["facility_uid"] == "nope"
