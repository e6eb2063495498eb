"""Reference SQL definitions for validating job results with DuckDB on a small sample.

Each package stores its definitions in its `sql` directory. A definition is a single SELECT over
the extracts and other definitions, which it references by file name as if they were views.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def find_definition_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    sql_dirs = (*Path(__file__).parent.glob("*/sql"), *extra_dirs)
    return {path.stem: path for sql_dir in sql_dirs for path in sql_dir.glob("*.sql")}


def build_definition_sql(name: str, *extra_dirs: Path) -> str:
    """Build a single SQL statement for definition `name`, with its dependencies as CTEs."""
    files = find_definition_files(*extra_dirs)
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", files[current].read_text()
        )
        dependencies[current] = sorted(files.keys() & referenced_tables)
        pending += (dep for dep in dependencies[current] if dep not in dependencies)
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{files[cte_name].read_text()})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
