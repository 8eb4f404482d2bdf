"""Reference SQL, in DuckDB's dialect, that defines the expected result of each exact query.

The statements live in the ``sql`` directory next to each package's queries. They favour clarity
over scalability, share no code with the Spark jobs, and serve as test oracles for those jobs.
They read exported tables through the common table expressions (CTEs) in ``readings.sql``.
For approximate queries and models, ``sql/exact_part`` covers the rows and columns that are exact.
"""

from __future__ import annotations

import re
from importlib.resources import files

_MACRO_PATTERN = re.compile(
    r"^CREATE MACRO (\w+)\(argument\) AS(.*?);$", re.MULTILINE | re.DOTALL
)


def load_statements(package: str, sql_dir: str = "sql") -> dict[str, str]:
    """Load self-contained statements by query name from a package such as ``tripmart.reports``."""
    sql_files = (
        file
        for file in (files(package) / sql_dir).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): expand_statement(file.read_text("utf-8"))
        for file in sorted(sql_files, key=lambda file: file.name)
    }


def expand_statement(query: str) -> str:
    """Return ``query`` as a single statement, with the shared CTEs prepended and macros inlined."""
    shared_dir = files(__name__)
    statement = (
        f"{(shared_dir / 'readings.sql').read_text('utf-8')}SELECT * FROM (\n{query})"
    )
    macros = dict(
        _MACRO_PATTERN.findall((shared_dir / "macros.sql").read_text("utf-8"))
    )
    call_pattern = re.compile(rf"\b({'|'.join(macros)})\(([^()]+)\)")
    return call_pattern.sub(
        lambda m: f"({macros[m[1]].replace('argument', m[2])})", statement
    )
