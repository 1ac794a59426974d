"""Export-document report, on envelopes and records built here."""

from __future__ import annotations

import datetime as dt

from hmis_analytics.operators import ingest
from hmis_analytics.sources.tables import DATA_VALUES_SCHEMA, VALUE_EXPORTS_SCHEMA


def test_document_counts_and_corrupt_envelopes(spark):
    t = dt.datetime(2024, 3, 1)
    envelopes = spark.createDataFrame(
        [
            (1, "dataValueSets", "2.40", "2024-03-01T00:00:00.000", None, t),
            (2, None, "2.40", "2024-03-01T00:00:00.000", None, t),
            (3, "dataValueSets", "2.40", "2024-02-30T00:00:00.000", None, t),
            (4, "dataValueSets", "2.40", "2024-03-01 10:00:00", None, t),
            (5, "dataValueSets", "2.40", None, None, t),
        ],
        VALUE_EXPORTS_SCHEMA,
    )

    def rec(e, element):
        return (e, element, "202401", "F", "C", "A", "1", None, None, None, None, None)

    values = spark.createDataFrame([rec(1, "E"), rec(1, None), rec(2, "E"), rec(9, "E")], DATA_VALUES_SCHEMA)
    updates = spark.createDataFrame([rec(1, "E")], DATA_VALUES_SCHEMA)
    got = {r["export_id"]: (r["records"], r["quarantined"], r["corrupt_envelope"])
           for r in ingest.export_document_stats(envelopes, values, updates).collect()}
    assert got == {1: (3, 1, False), 2: (1, 0, True), 3: (0, 0, True), 4: (0, 0, False), 5: (0, 0, True)}
