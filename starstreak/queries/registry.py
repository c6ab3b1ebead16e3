"""Look up predefined queries and their SQL statements by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template
from types import ModuleType

from pyspark.sql import DataFrame

from starstreak.queries import archive, extraction, history, logbook, runs, spectra

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def load_duckdb_sql(name: str) -> str:
    """Load `sql/<name>.sql`, recursively replacing each `$ref` with `sql/ref.sql` as a subquery."""
    template = Template(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
    subqueries = {
        ref: f"(\n{load_duckdb_sql(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
