"""Query discovery for the CLI and tests.

A query is a public function whose first two parameters are ``spark`` and ``data_dir`` and that
returns a DataFrame.
"""

import importlib
import importlib.util
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlens import models, plans, streaming

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    queries = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            queries |= {
                name: member
                for name, member in members.items()
                if _is_query(member, module_info.name)
            }
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def _is_query(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__[0] == "_"
    ):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
