"""Reference SQL (DuckDB dialect) stating what some queries return.

The SQL files live beside the code they describe; tables are visible as views
under their own names. Files that build on another query's result name it as
a table (`header_metadata`, `coerce_age`); `composed` puts those in front as
common table expressions.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent.parent

# Queries other SQL files read as tables, with the file that states each.
BUILDING_BLOCKS = {
    "header_metadata": "sources/header_metadata.sql",
    "coerce_age": "operators/coerce_age.sql",
    "severity_label": "operators/severity_label.sql",
}


def read(relative: str) -> str:
    """The text of one SQL file of the package, e.g. 'sources/scan_records.sql'."""
    return (PACKAGE / relative).read_text()


def composed(relative: str, uses: tuple[str, ...] = ("header_metadata",)) -> str:
    """One SQL file with the queries it reads as tables put in front as views of a WITH clause."""
    parts = [f"{name} AS (\n{read(BUILDING_BLOCKS[name])}\n)" for name in uses]
    body = "\n".join(line for line in read(relative).splitlines() if not line.lstrip().startswith("--")).lstrip()
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(parts) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(parts) + "\n" + body
