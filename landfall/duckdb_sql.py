"""The results of the queries, stated a second time in DuckDB's SQL as a cross-check.

Each package keeps one ``sql/<name>.sql`` file per result, written over views named after the
snapshot's tables. A line such as ``-- needs: latest_records`` lets a file use others as tables.
"""

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent
DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def find_sql_files(root: Path = PACKAGE_ROOT) -> dict[str, Path]:
    """The SQL files of the packages under a folder, by name."""
    return {path.stem: path for path in root.glob("*/sql/*.sql")}


def statement(name: str, root: Path = PACKAGE_ROOT) -> str:
    """One self-contained statement: the named file, preceded by everything it needs."""
    files = find_sql_files() | find_sql_files(root)
    parts: dict[str, str] = {}

    def include(part: str) -> None:
        text = files[part].read_text(encoding="utf-8")
        for line in DEPENDENCY_PATTERN.findall(text):
            for needed in line.split(", "):
                include(needed)
        parts.setdefault(part, text)

    include(name)
    tables = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {tables}\nSELECT * FROM {name}"
