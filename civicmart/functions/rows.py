"""Multi-column and aggregate expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart.functions import ColumnOrName


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all columns are non-null. Empty strings count as non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(cond, label) for label, cond in conditions.items()])
    )


def most_frequent_value(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return a group's non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct(F.negative(count), value)
    return F.min_by(value, F.when(F.isnotnull(value), sort_key))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return a group's sum, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
