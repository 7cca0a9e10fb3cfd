"""Surrogate and composite key expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart.functions import ColumnOrName, as_column

# The null placeholder and field separator used in surrogate keys. Keys already stored in
# warehouses and dashboards depend on both.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 hash of a natural key.

    Hashing needs no sequence generator, so any task can compute the key. Different inputs can
    concatenate to the same string, e.g. ``(a-b, c)`` and ``(a, b-c)``; the key tests report these
    collisions.
    """
    placeholder = F.lit(NULL_PLACEHOLDER)
    parts = [
        F.coalesce(as_column(column).cast("string"), placeholder) for column in columns
    ]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def null_safe_composite_key(*string_columns: ColumnOrName) -> Column:
    """Build a string key that two rows share only if all columns are null-safe equal."""
    return F.to_json(F.array(*string_columns))
