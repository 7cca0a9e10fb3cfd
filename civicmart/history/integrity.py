"""Detect history table integrity violations caused by interrupted or duplicate runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.rows import matching_labels
from civicmart.history.versions import get_ordered_versions

# Maps each violation type to the SQL predicate that detects it.
INTEGRITY_CHECKS = {
    "empty_interval": "valid_to <= valid_from",
    "unclosed": "valid_to IS NULL AND next_from IS NOT NULL",
    "overlap": "valid_to > next_from",
    "gap": "valid_to < next_from",
    "no_current": "valid_to IS NOT NULL AND next_from IS NULL",
    "no_change": "previous = struct(status)",
    "repeated": "copies > 1",
}


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Return one row per version and failed integrity check."""
    versions = (
        get_ordered_versions(history)
        .with_previous("previous", F.struct("status"))
        .with_next("next_from", F.col("valid_from"))
    )
    violations = matching_labels(
        {name: F.expr(condition) for name, condition in INTEGRITY_CHECKS.items()}
    )
    return versions.rows.select(
        "unique_key", "valid_from", F.explode(violations).alias("problem")
    )
