"""End-to-end jobs: ``job(spark, data_dir)`` reads the tables in ``data_dir`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (movies, ratings, tags, run_summaries).
Jobs that must leave output behind (feature tables, models, run logs) write it below
the session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect) stating what job ``name`` returns, over tables named as in the data folder."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
