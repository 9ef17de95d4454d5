"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each statement lives in a `sql` directory next to its job and reads the input tables as views. They
favor clarity, using whole-group windows and all-pairs joins, so they document the jobs and validate
them independently on small data. A statement can declare dependencies on others in its first line,
e.g. `-- uses: teams, credits`. An alias such as `load_tournaments AS tournaments` substitutes a
statement for an input table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"-- uses: (.*)")


def exists(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    if not (uses_match := _USES_PATTERN.match(sql)):
        return sql
    dependencies = [item.split(" AS ") for item in uses_match[1].split(", ")]
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{build_statement(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
