"""Load the ``.sql`` files next to the queries: DuckDB reference implementations used to cross-check each result.

Each file is named after its result. Its ``-- uses:`` line lists the upstream results that it reads as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class Statements:
    """SQL statements from this package and any extra directories, keyed by name."""

    def __init__(self, *extra_dirs: Path) -> None:
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for root in search_dirs
            for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        return self._texts[name]

    def steps(self, name: str) -> list[str]:
        """Return ``name`` and its transitive dependencies in topological order, dependencies first."""
        directives = (
            line.removeprefix(_USES_DIRECTIVE)
            for line in self[name].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        dependencies = (
            step
            for line in directives
            for dep in line.split(",")
            for step in self.steps(dep.strip())
        )
        return [*dict.fromkeys(dependencies), name]

    def standalone(self, name: str) -> str:
        """Build a single query that reads only source tables, with its dependencies included as CTEs."""
        ctes = ",\n".join(
            f"{step} AS MATERIALIZED (\n{self[step]})" for step in self.steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
