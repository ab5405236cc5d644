"""DataFrame -> DataFrame operators over all matches at once.

Some operators have reference SQL (DuckDB dialect) beside their code, in ``<query>.sql`` files of
this folder, stating what the query returns over the landed tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL over views named like the landed tables."""
    return {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
