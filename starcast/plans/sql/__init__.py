"""DuckDB reference queries that the tests use to verify each job's output.

The queries favour readability over performance. `${name}` expands to the contents of `name.sql`;
files that do not match a job name contain these shared fragments.
"""

from pathlib import Path
from string import Template


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load and expand the SQL templates in this directory and `extra_dirs`, keyed by file stem."""
    sql_dirs = (Path(__file__).parent, *extra_dirs)
    templates = {
        path.stem: path.read_text()
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }
    while True:
        expanded = {
            name: Template(sql).safe_substitute(templates)
            for name, sql in templates.items()
        }
        if expanded == templates:
            return templates
        templates = expanded
