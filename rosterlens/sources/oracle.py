"""Expected-result SQL (DuckDB dialect) stated beside the queries it checks.

Each ``.sql`` file in ``rosterlens/operators`` whose name matches a query
holds SQL over the tables registered as views under their own names; tests
run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def all_queries() -> dict[str, str]:
    folder = resources.files("rosterlens.operators")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
