"""Independent SQL statements of what several jobs return.

Each ``<job>.sql`` file states, in DuckDB's dialect over views named like the
tables, the rows one job returns.  They are test oracles: the test suite runs
them with DuckDB and compares the Spark result with them.
"""

from __future__ import annotations

from importlib import resources


_USES = "-- uses: "


def statement(name: str) -> str:
    """Text of ``<name>.sql``, preceded by the shared steps it names on a
    ``-- uses: <file>`` line."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    prefix = []
    for line in text.splitlines():
        if line.startswith(_USES):
            prefix.append(statement(line[len(_USES):].strip()))
    return "".join(prefix) + text


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
