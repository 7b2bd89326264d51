"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file in ``sql/`` is named after the job it describes and reads the input tables as views
named after them (``invoice_messages``, ``trade_rows``, ``reward_balances``, ...).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("ledgerline.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files("ledgerline.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
