"""Reference SQL for the jobs whose result one SQL statement can state.

Each ``<job>.sql`` file in this folder states, for DuckDB over the input tables
registered as views under their own names, what the job of the same name
returns. The test suite runs both and compares the results.
"""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

HERE = Path(__file__).parent


def all_reference_sql() -> dict[str, str]:
    """Map job name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}


def job_function(name: str):
    """The job of a given name among the plan modules."""
    import loadwright.plans as plans

    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"loadwright.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
