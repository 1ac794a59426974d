"""Every job runs on a landing folder whose tables have no rows."""

from __future__ import annotations

import pytest

from hmis_analytics import jobs
from hmis_analytics.operators.checks import GateFailure
from hmis_analytics.sources.tables import SCHEMAS

JOB_NAMES = sorted(
    n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-tables"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOB_NAMES)
def test_job_on_empty_tables(spark, empty_dir, job):
    if job in ("quality_gates", "build_warehouse"):
        with pytest.raises(GateFailure):
            getattr(jobs, job)(spark, empty_dir).collect()
        return
    rows = getattr(jobs, job)(spark, empty_dir).collect()
    if job in ("ingest_stats", "unresolved_stats"):
        assert len(rows) == 1 and all(v == 0 for v in rows[0])
    elif job in ("contract_report", "contract_types"):
        assert rows
    else:
        assert rows == []
