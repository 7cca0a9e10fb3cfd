"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicmart.geo import queries as geo
from civicmart.history import queries as history
from civicmart.ingest import queries as ingest
from civicmart.jobs import queries as jobs
from civicmart.learning import queries as learning
from civicmart.plans import queries as plans
from civicmart.quality import queries as quality
from civicmart.reports import queries as reports
from civicmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        plans,
        jobs,
        history,
        quality,
        reports,
        geo,
        learning,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
