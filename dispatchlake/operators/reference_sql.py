"""Reference SQL for the reports, as DuckDB text over the landed feed tables.

Each ``sql/<name>.sql`` file states what one report returns, in plain SQL
over ``silver_drivers``, ``silver_orders``, ``silver_status`` (and the
resolved orders); those, in turn, are SQL files over the feed tables
``driver_feed``, ``order_feed``, ``status_feed``, ``status_lines`` and
``landing_files``. The tests run them in DuckDB and compare with the Spark
reports. Record hashes are Spark's own Murmur3 and have no SQL counterpart.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Building blocks, in dependency order; each becomes a common table expression.
LAYERS = [
    "clock",
    "status_events",
    "silver_drivers",
    "silver_orders",
    "silver_orders_resolved",
    "silver_status",
]


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in LAYERS)


def reference_sql(name: str) -> str:
    """One DuckDB statement: the layers as CTEs, then the report."""
    ctes = ",\n".join(f"{layer} AS (\n{sql_text(layer)}\n)" for layer in LAYERS)
    return f"WITH {ctes}\n{sql_text(name)}"
