"""Published tables of each job family, built from the operators.

Every query has a DataFrame-level function and a ``<name>_job(spark, root)``
that reads the landed tables under ``root``. Where a query's result can be
stated in SQL, the statement lives beside the module as ``<name>.sql`` and is
read with :func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement (DuckDB dialect, tables as views) stating what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
