"""Expected-result SQL for the reports, as DuckDB statements over the raw extracts.

Each ``<query>.sql`` file in this folder states, in plain SQL over views named
as the extracts, what the query of that name returns. They serve as
independent checks of the Spark jobs: the tests run both and compare. File
order, where a rule depends on it, is the scan order ``row_number() OVER ()``
of a view over one file.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parents[1]


def oracle_statements() -> dict[str, str]:
    """Query name to its expected-result SQL, from the .sql files beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.glob("*/*.sql"))}
