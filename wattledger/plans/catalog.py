"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans import (
    billing,
    consumption,
    detection,
    efficiency,
    extracts,
    findings,
    forecasting,
    loading,
    quality,
    reporting,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loading,
    quality,
    extracts,
    consumption,
    efficiency,
    billing,
    findings,
    detection,
    forecasting,
    reporting,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_sql(name: str) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
