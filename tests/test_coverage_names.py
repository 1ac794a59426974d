"""Country names with dots, or that differ only in case, in the coverage reports."""

from hmis_analytics.operators import reports


def test_any_country_name(spark):
    rows = [("e1", "St. Lucia"), ("e1", "Kenya"), ("e2", "KENYA"), ("e2", None), ("e2", None)]
    fact = spark.createDataFrame(rows, "dataElement_uid string, country_name string")
    found = {(r[0], r[1]): r[2] for r in reports.element_country_coverage(fact).collect()}
    countries = ["KENYA", "Kenya", "St. Lucia", "unresolved"]
    expected = {"e1": [0, 1, 1, 0], "e2": [1, 0, 0, 1]}
    assert found == {(e, c): flag for e, flags in expected.items() for c, flag in zip(countries, flags, strict=True)}
    assert {r[0]: list(r)[1:] for r in reports.coverage_matrix(fact).collect()} == expected
