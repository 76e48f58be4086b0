"""Reference SQL for each query, in the DuckDB dialect, used to validate the Spark jobs.

Each ``sql/<name>.sql`` file next to a package's code reads the raw tables by name. It may also depend on
other statements, which it declares in a comment line starting with ``-- uses:``. To run another statement
on different inputs, it places ``${name}`` inside a ``WITH`` clause that redefines those inputs.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


class SqlStatements:
    """SQL statements loaded recursively from the given directories, defaulting to this package."""

    def __init__(self, *directories: Path):
        paths = (
            path
            for directory in directories or [Path(__file__).parent]
            for path in directory.rglob("*.sql")
        )
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _dependencies(self, name: str) -> dict[str, list[str]]:
        dependencies = re.findall(
            r"\w+", " ".join(_USES_PATTERN.findall(self._texts[name]))
        )
        graph = {name: dependencies}
        for dependency in dependencies:
            graph |= self._dependencies(dependency)
        return graph

    def standalone(self, name: str) -> str:
        """Return a self-contained statement with all its dependencies inlined as CTEs."""
        sorted_names = TopologicalSorter(self._dependencies(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self._texts[cte_name]})"
            for cte_name in sorted_names
        )
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: self.standalone(match[1]),
            f"WITH {ctes}\nSELECT * FROM {name}",
        )
