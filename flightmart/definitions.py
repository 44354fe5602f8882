"""Load the reference ``.sql`` files stored alongside the jobs.

Each file defines a job's expected output in simple SQL (DuckDB dialect) that is not tuned for scale.
Tests run these queries and compare the results with Spark's. ``${name}`` expands to ``name.sql`` as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_LIBRARY_DIR = Path(__file__).parent


def load_sql_definition(name: str, search_dir: Path = _SQL_LIBRARY_DIR) -> str:
    """Find ``name.sql`` under ``search_dir`` and return its SQL with any referenced library queries inlined."""
    path = next(search_dir.rglob(f"{name}.sql"), None)
    if path is None:
        raise KeyError(f"no {name}.sql below {search_dir}")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
