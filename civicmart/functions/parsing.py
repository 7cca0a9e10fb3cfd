"""Parse timestamps and numbers from raw strings.

Spark's casts are more permissive than the source formats: they accept ``2026`` as a timestamp and
``1.5d`` as a number. Values are therefore validated with a regex, and the cast only converts them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicmart.functions import ColumnOrName, as_column

# An ISO date with optional time, fractional seconds and UTC offset.
TIME_PATTERN = r"^ *\d\d\d\d-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)? *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def read_time(text: ColumnOrName) -> Column:
    """Parse a timestamp (UTC by default), ignoring surrounding spaces; return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def read_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, ignoring surrounding spaces; return null if invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)
