"""Business operators, one module per area.

Each query has two forms: a function of a ``Tables`` set (``..._from``) that
composes with other operators, and a function of ``(spark, location)`` that
reads the tables stored at ``location``. Where a query's result can be stated in
plain SQL, a ``<query>.sql`` file beside the module states it for DuckDB over
the same tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of a query's result, kept beside its code."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()
