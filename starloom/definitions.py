"""Reference SQL definitions of the queries, which the tests run on DuckDB and compare with Spark.

Each package stores its definitions in `sql/<name>.sql`. A `${other}` placeholder expands to the
named definition as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the named query has a SQL definition."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a definition as self-contained SQL with all placeholders expanded."""
    return expand_definitions(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Inline each definition referenced in `sql` as a subquery."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"({load_sql_definition(name)})" for name in template.get_identifiers()}
    )
