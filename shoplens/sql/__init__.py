"""Reference SQL: a plain statement of what each query returns.

One file per query, in portable SQL over the raw tables registered as views
under their table names (`shop_events`, `shop_events_late`, `shop_items`,
`shop_users`). The statements are brute-force on purpose - direct joins, no
pre-aggregation - so that they check the Spark plans independently; the
tests run them on DuckDB and compare results row by row.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of query `name`."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
