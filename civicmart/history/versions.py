"""Read the status history as ordered, deduplicated versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.history import VERSION_KEY
from civicmart.operators.sequences import PartitionedSequences


def get_ordered_versions(
    history: DataFrame, columns: Sequence[str] = (*VERSION_KEY, "valid_to", "status")
) -> PartitionedSequences:
    """Return each request's distinct versions by ``valid_from``, with a ``copies`` row count."""
    return PartitionedSequences.of(
        history.select(*columns),
        ["unique_key"],
        ["valid_from"],
        reduce=lambda df, _: df.groupBy(*df.columns).agg(F.count("*").alias("copies")),
    )
