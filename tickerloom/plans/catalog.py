"""Discover jobs and load their reference SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_ROOT = Path(__file__).parent


@cache
def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages([str(_ROOT)], f"{__package__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data"] and not name.startswith("_"):
                jobs[name] = function
    return jobs


@cache
def load_sql_statements() -> dict[str, str]:
    """Return the text of every SQL file, keyed by name. Each defines a job or a shared step."""
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _ROOT.glob("*/*.sql")
    }


def build_standalone_sql(name: str) -> str:
    """Return the named statement as a self-contained DuckDB query over the landing tables."""
    return prepend_ctes(load_sql_statements()[name])


def prepend_ctes(sql: str) -> str:
    """Prepend the statements that `sql` depends on as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, query: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if source in load_sql_statements() and source not in ctes:
                add_cte(source, load_sql_statements()[source])
        ctes[name] = query

    add_cte("result", sql)
    clauses = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM result"
