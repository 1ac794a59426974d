"""DuckDB SQL stating what the jobs return, used to check them.

Each ``<job>.sql`` file is the body of one check query. It may use the
shared stages of ``stages.sql`` (valid rows, lookups, the record chain and
the fact), which are prepended as common table expressions. The SQL runs
over views named after the export tables.
"""

from __future__ import annotations

import re
from importlib import resources

_HERE = resources.files(__name__)


def _read(name: str) -> str:
    return (_HERE / name).read_text()


CHAIN_INPUT = "chain_input AS (\n    SELECT * FROM valid\n)"


def check_sql(job: str) -> str:
    """The full check query of ``job``: shared stages, then its body.

    A body whose first line is ``-- chain input: <fragment>`` runs the
    record chain over the rows of ``<fragment>.sql`` instead of the valid
    rows of ``data_values``. ``(job:<name>)`` stands for the check query of
    another job.
    """
    body = re.sub(r"\(job:(\w+)\)", lambda other: f"({check_sql(other[1])})", _read(f"{job}.sql").strip())
    stages = _read("stages.sql")
    first, _, rest = body.partition("\n")
    if first.startswith("-- chain input:"):
        fragment = _read(first.split(":", 1)[1].strip() + ".sql.part").strip()
        stages = stages.replace(CHAIN_INPUT, f"chain_input AS (\n{fragment}\n)")
        body = rest.strip()
    joiner = "\n" if body[:6].upper() == "SELECT" else ",\n"
    return stages.rstrip() + joiner + body


def build_warehouse_sql() -> str:
    """Row counts the warehouse build reports for its published datasets."""
    from hmis_analytics.plans.warehouse import LAYOUT

    return warehouse_summary_sql([d for d in LAYOUT if d != "contract_report"])


def _as_subquery(job: str) -> str:
    body = _read(f"{job}.sql").strip()
    return body if body[:6].upper() == "SELECT" else "WITH " + body


def warehouse_summary_sql(datasets: list[str]) -> str:
    """Row count of each published dataset, from the datasets' own check SQL."""
    counts = "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dataset, (SELECT count(*) FROM ({_as_subquery(d)})) AS rows" for d in datasets
    )
    return _read("stages.sql").rstrip() + "\n" + counts


def check_queries() -> dict[str, str]:
    """Check SQL of every job that has a ``.sql`` file, and of the warehouse summary."""
    jobs = sorted(p.name[:-4] for p in _HERE.iterdir() if p.name.endswith(".sql") and p.name != "stages.sql")
    queries = {j: check_sql(j) for j in jobs}
    queries["build_warehouse"] = build_warehouse_sql()
    return queries
