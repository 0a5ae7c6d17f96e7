"""Load the reference SQL query for a job.

Jobs whose result can be expressed in SQL have a ``<job>.sql`` file next to their module. The queries target
DuckDB, use default parameters and are not tuned for scale. Tests check each job's output against its query.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def plain_sql(job: Callable) -> str | None:
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
