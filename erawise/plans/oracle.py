"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the query code states, for DuckDB over the
same tables registered as views under their table names, what the query of
that name returns.  Shared pieces live in ``_*.sql`` files and are spliced in
where a query names them as ``{piece}``; the line rule is one such piece.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SQL_DIR = _HERE / "sql"


def _pieces() -> dict[str, str]:
    return {p.stem.lstrip("_"): p.read_text() for p in _SQL_DIR.glob("_*.sql")}


def expand(text: str) -> str:
    """Splice the shared pieces (``{line_rule}``, ...) into one SQL text."""
    for name, piece in _pieces().items():
        text = text.replace("{" + name + "}", piece.strip())
    return text


def sql_files(folder: Path) -> dict[str, str]:
    """``{file stem: expanded SQL}`` for the ``*.sql`` files of a folder (pieces excluded)."""
    return {path.stem: expand(path.read_text())
            for path in sorted(folder.glob("*.sql")) if not path.name.startswith("_")}


def oracle_queries() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every library query with reference SQL."""
    return sql_files(_SQL_DIR)
