"""Reference SQL defining each query's expected result with default parameters.

The files live in a ``sql`` directory next to the code they describe. They target DuckDB and favour
clarity over performance; the tests compare the Spark jobs against them. Each file declares its
dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Build a standalone query over the extract tables, inlining dependencies as CTEs."""
    files = find_definition_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
