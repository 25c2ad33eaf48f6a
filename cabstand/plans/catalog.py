"""Look up plans and their equivalent SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from cabstand.plans import demand, fares, models, preparation, quality, travel

Plan = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = files(__package__) / "sql"


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: function
        for module in (preparation, demand, fares, travel, quality, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_views(query: str) -> str:
    """Prepend the view definitions in ``sql/shared_views.sql`` to make ``query`` self-contained."""
    views = (_SQL_FOLDER / "shared_views.sql").read_text()
    return f"{views}SELECT * FROM (\n{query}\n)"


def plan_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB SQL over the raw tables, or None if it has none."""
    sql_file = _SQL_FOLDER / f"{plan.__name__}.sql"
    return with_shared_views(sql_file.read_text()) if sql_file.is_file() else None
