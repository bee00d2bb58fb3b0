"""Reference SQL for the queries, which the tests run in DuckDB and compare with the Spark results.

A query's spec is `sql/<query>.sql` in its package. A header such as `-- reads: valid_sales` declares the
other specs that it depends on. The SQL favors obvious correctness over performance.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


class Specs:
    """Registry of the SQL specs in this package and any additional folders."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str) -> str:
        """Build a self-contained query over the source tables, with the spec's dependencies as CTEs."""
        cte_names = TopologicalSorter(self._needs(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needs(self, name: str) -> dict[str, list[str]]:
        headers = re.findall(r"^-- reads: (.+)", self._texts[name], re.MULTILINE)
        graph = {
            name: [
                dependency for header in headers for dependency in header.split(", ")
            ]
        }
        for dependency in graph[name]:
            graph |= self._needs(dependency)
        return graph
