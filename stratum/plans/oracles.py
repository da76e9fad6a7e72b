"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is a DuckDB query over the bronze tables
registered as views under their own names; it spells out a job's rules
independently of the Spark implementation, for tests to compare against.
Where the current row of a key is ambiguous (two rows tie on updated and
landed time), the SQL breaks the tie by the remaining columns, largest first,
as the Spark operator does. A query whose first line says ``-- Builds on:`` reads
the results of the queries named there as tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


BUILDS_ON = "-- Builds on: "


def load(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, query = text.partition("\n")
    if not first.startswith(BUILDS_ON):
        return text
    inputs = ", ".join(f"{n} AS (\n{load(n)})" for n in first.removeprefix(BUILDS_ON).split(", "))
    return f"WITH {inputs}\nSELECT * FROM (\n{query})"


def load_all() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
