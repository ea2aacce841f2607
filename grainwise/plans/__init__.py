"""Jobs over the retail, support and claims stars, and the dashboard refresh.

Every public job takes ``(spark, base_dir)``, where ``base_dir`` holds the
source tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def expected_sql(name: str) -> str:
    """Independent SQL statement of a job's expected result, over views named like the source tables."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
