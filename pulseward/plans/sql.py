"""Loads the reference DuckDB SQL that defines a job's result independently of its Spark plan."""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_DEFINITIONS_DIR = _PLANS_DIR / "definitions"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_definitions(sql: str) -> dict[str, str]:
    """Recursively resolve the shared definitions in a statement's `-- uses:` line, in dependency order."""
    definitions: dict[str, str] = {}
    for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
        body = (_DEFINITIONS_DIR / f"{name}.sql").read_text(encoding="utf-8")
        definitions |= {**_resolve_definitions(body), name: body}
    return definitions


def load_statement(path: Path) -> str:
    """Load a SQL file as a self-contained statement over the input tables, with shared definitions as CTEs."""
    sql = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_definitions(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_job_statements() -> dict[str, str]:
    """Load the SQL statement of each job that has one, keyed by job name."""
    paths = (
        path
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.parent != _DEFINITIONS_DIR
    )
    return {path.stem: load_statement(path) for path in paths}
