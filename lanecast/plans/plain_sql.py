"""Reference implementations of the named queries in DuckDB SQL, used by the tests to verify results.

Each `.sql` file is stored next to its query and named after its result. It may select from the input tables, or
from another file's result by using that file's name. A `-- use A as B` directive substitutes A for B in every CTE
of the statement, so the same logic can be reused for other run times or inputs.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8").strip()
        for file in sorted(Path(__file__).parent.glob("*/*.sql"))
    }


def sql_query_names() -> list[str]:
    """Return the names of all available SQL statements."""
    return list(_load_statements())


def statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with its dependencies included as CTEs."""
    statements = _load_statements()
    statements = statements | {
        original: statements[replacement]
        for replacement, original in re.findall(
            r"^-- use (\w+) as (\w+)$", statements[name], re.M
        )
    }
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = sorted(
                set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current]))
                & statements.keys()
            )
            pending += dependencies[current]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
