"""JSON export documents: read with fixed schemas, flattened, landed as Parquet.

The documents are made up for the test.
"""

from __future__ import annotations

import json
import os
from hmis_analytics.__main__ import main


def value_doc(records, **envelope):
    return {"responseType": "dataValueSets", "version": "2.40", "exportDate": "2024-03-01T00:00:00.000", "dataValues": records, **envelope}


RECORDS = [
    {"dataElement": "E1", "period": "202401", "orgUnit": "F1", "categoryOptionCombo": "C1", "attributeOptionCombo": "A1",
     "value": "5", "storedBy": "user1", "created": "2024-02-01T00:00:00.000", "lastUpdated": "2024-02-02T00:00:00.000",
     "followup": False},
    {"dataElement": "E1", "period": None, "orgUnit": "F1", "value": "7", "followup": "false"},
    {"dataElement": "E2", "period": "202401", "orgUnit": "F1", "value": "n/a", "followup": True},
]

METADATA = {"date": "2024-03-01", "version": "2.40",
            "dataElements": [{"id": "E1", "name": "Visits", "valueType": "INTEGER_ZERO_OR_POSITIVE", "aggregationType": "SUM"},
                             {"id": "E2", "name": "Rate", "valueType": "PERCENTAGE", "aggregationType": "AVERAGE"}],
            "categoryOptionCombos": [{"id": "C1", "name": "default"}]}
ORGS = {"date": "2024-03-01", "version": "2.40", "organisationUnits": [
    {"id": "K1", "name": "Country", "level": 1, "path": "/K1"},
    {"id": "R1", "name": "Region", "level": 2, "path": "/K1/R1", "parent": {"id": "K1", "name": "Country"}},
    {"id": "D1", "name": "District", "level": 3, "path": "/K1/R1/D1", "parent": {"id": "R1", "name": "Region"}},
    {"id": "F1", "name": "Facility", "level": 4, "path": "/K1/R1/D1/F1", "parent": {"id": "D1", "name": "District"}},
]}
PROGRAMS = {"date": "2024-03-01", "version": "2.40", "programs": [
    {"id": "P1", "name": "HIV", "healthArea": "HIV", "country": "Country", "dataElements": ["E1", "E2"]}]}


def write_lines(path, docs):
    with open(path, "w") as fh:
        for d in docs:
            fh.write(json.dumps(d) + "\n")


def write_pretty(path, doc):
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)


def exports(folder, spread):
    """The same exports, as lines of one file or as pretty-printed files of their own."""
    os.makedirs(folder)
    texts = {"comment": "two\nlines, \u00fc and \u4e2d", "storedBy": "a\ttab \"quoted\""}
    values = [value_doc([{**RECORDS[0], **texts}, RECORDS[1]]), value_doc(RECORDS[2:]), value_doc(RECORDS[2:]), value_doc([])]
    old = {**METADATA, "date": "2024-02-29T10:00:00.998", "dataElements": []}
    latest = {**METADATA, "date": "2024-02-29T10:00:00.999"}
    if spread:
        os.makedirs(f"{folder}/data_values")
        for i, doc in enumerate(values):
            write_pretty(f"{folder}/data_values/{9 - i}.json", doc)
        write_pretty(f"{folder}/metadata-1.json", latest)
        write_pretty(f"{folder}/metadata-2.json", old)
        write_pretty(f"{folder}/org_units.json", ORGS)
    else:
        write_lines(f"{folder}/data_values.json", values)
        write_lines(f"{folder}/metadata.json", [old, latest])
        write_lines(f"{folder}/org_units.json", [ORGS])
    write_lines(f"{folder}/programs.json", [PROGRAMS])


def test_the_layout_of_files_changes_nothing(spark, scratch):
    facts = []
    for spread in (False, True):
        exports(f"{scratch}/in{spread}", spread)
        assert main(["load-json", "--json-dir", f"{scratch}/in{spread}", "--output-dir", f"{scratch}/out{spread}"]) == 0
        fact = spark.read.parquet(f"{scratch}/out{spread}/fact_service_delivery")
        facts.append(sorted(map(tuple, fact.select(sorted(fact.columns)).collect()), key=repr))
    assert facts[0] == facts[1]
    assert len(facts[0]) == 3  # the record in two identical documents counts twice
    fact = spark.read.parquet(f"{scratch}/outTrue/fact_service_delivery")
    assert fact.where("dataElement_uid = 'E2'").select("export_id").distinct().count() == 2
    first = fact.where("dataElement_uid = 'E1'").first()
    assert (first.comment, first.storedBy) == ("two\nlines, \u00fc and \u4e2d", 'a\ttab "quoted"')
    assert (first.dataElement_name, first.country_name, first.health_area, first.typed_value) == ("Visits", "Country", "HIV", 5.0)
    assert spark.read.parquet(f"{scratch}/outTrue/quarantined_rows").count() == 1
    assert spark.read.parquet(f"{scratch}/outTrue/landed/value_exports.parquet").count() == 4


def test_unreadable_documents_are_listed_and_land_nothing(spark, scratch):
    exports(f"{scratch}/in", False)
    with open(f"{scratch}/in/data_values.json", "a") as fh:
        fh.write('{"dataValues": [{"dataElement": "E1"\n')
    with open(f"{scratch}/in/data_values-2.json", "w") as fh:
        fh.write('{\n "dataValues": [\n')
    main(["load-json", "--json-dir", f"{scratch}/in", "--output-dir", f"{scratch}/out"])
    found = spark.read.parquet(f"{scratch}/out/landed/unreadable_documents.parquet").collect()
    assert sorted((r.export, r.source_file.rsplit("/", 1)[1]) for r in found) == [("data_values", "data_values-2.json"), ("data_values", "data_values.json")]
    assert spark.read.parquet(f"{scratch}/out/landed/data_values.parquet").count() == 4
