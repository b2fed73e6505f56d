"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes one query's result from the landed
tables, registered as views under their table names. The files share the
ledger definition in ``sql/_ledger.sql``, which is prefixed as a CTE chain.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("passbook.plans").joinpath("sql", name).read_text()


def oracle_queries() -> dict[str, str]:
    folder = resources.files("passbook.plans").joinpath("sql")
    if not folder.is_dir():
        return {}
    ledger = _read("_ledger.sql") if folder.joinpath("_ledger.sql").is_file() else ""
    out = {}
    for f in sorted(folder.iterdir()):
        if not f.name.endswith(".sql") or f.name.startswith("_"):
            continue
        body = f.read_text()
        out[f.name[:-4]] = body.replace("-- @ledger", ledger) if ledger else body
    return out
