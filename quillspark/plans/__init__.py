"""Jobs over the marketplace tables: each takes ``(spark, root)`` where ``root``
holds one ``<table>.parquet`` per table, and returns a DataFrame.

Each domain is a subpackage; where a job's result can be stated in SQL, the
statement sits beside it as ``<job>.sql`` and the tests compare the two.
"""

from __future__ import annotations

import os


def sql_text(package_file: str, name: str) -> str:
    """The SQL statement ``name``.sql stored beside a plan module."""
    with open(os.path.join(os.path.dirname(package_file), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
