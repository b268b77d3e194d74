"""DuckDB SQL reference queries for independently verifying the Spark jobs' results.

Each file contains one query over the input tables. Dependencies on other files are declared in a
`-- uses:` line.
"""

import re
from graphlib import TopologicalSorter
from importlib import resources


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    filenames = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Build one SQL statement for the named query, with its transitive dependencies as CTEs."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = (
            resources.files(__name__).joinpath(f"{current}.sql").read_text("utf-8")
        )
        uses_match = re.search(r"^-- uses: (.+)$", queries[current], re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += [dep for dep in dependencies[current] if dep not in queries]
    ctes = [
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
