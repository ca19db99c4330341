"""Reference SQL (DuckDB dialect) stating what each job returns.

A file whose first line is ``-- include: star`` is preceded by the definitions
of ``star.sql`` as common table expressions; several names are put together in
their order. Its body is either a ``SELECT`` or further ``, name AS (...)``
definitions followed by one. The views it reads carry the names of the source
tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = "-- include: "
#: Files that hold definitions only.
SHARED = ("star", "cleaned", "conventions")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str) -> str:
    """The complete reference query for job ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    if not body.startswith(_INCLUDE):
        return body
    line, body = body.split("\n", 1)
    shared = [(_HERE / f"{part}.sql").read_text().rstrip() for part in line.removeprefix(_INCLUDE).split()]
    return "WITH\n" + ",\n".join(shared) + "\n" + body
