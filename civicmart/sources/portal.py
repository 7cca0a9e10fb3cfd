"""The publisher's portal: a paginated source of service requests."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from civicmart.functions.parsing import read_time
from civicmart.functions.times import DAY, start_of_day
from civicmart.operators.paging import repartition_on_page_boundaries
from civicmart.schemas import SOURCE_FIELDS, SOURCE_RECORD
from civicmart.sources.http_client import RETRY_BACKOFF_SECONDS


class LoadError(RuntimeError):
    """The source returned data that must not be loaded. An immediate retry would not help."""


@dataclass(frozen=True)
class CreationWindow:
    """A half-open range ``[start, end)`` of UTC creation dates, unbounded if ``end`` is None."""

    start: date
    end: date | None = None

    def __str__(self) -> str:
        return f"the days from {self.start} " + (
            f"until {self.end}" if self.end else "on"
        )

    def holds(self) -> Column:
        """Return whether ``created_date`` is in the window, or null if it cannot be parsed.

        The string comparisons exist only for predicate pushdown and data skipping. Their bounds
        are padded by a day because the string may include a time zone offset.
        """
        created_str = F.col("created_date")
        created_at = read_time("created_date")
        prefilter = created_str >= str(self.start - DAY)
        in_window = created_at >= start_of_day(self.start)
        if self.end is not None:
            prefilter &= created_str < str(self.end + DAY)
            in_window &= created_at < start_of_day(self.end)
        return (prefilter | created_str.startswith(" ")) & in_window


def lookback_start(run_time: datetime, days: int) -> date:
    """Return the first UTC creation date in a lookback window of ``days`` days."""
    return run_time.astimezone(UTC).date() - timedelta(days=days)


def conform_to_source_schema(records: DataFrame) -> DataFrame:
    """Cast source fields to strings, drop unknown columns and fill missing ones with null."""
    input_cols = set(records.columns)
    return records.selectExpr(
        *[
            f"string({name if name in input_cols else 'NULL'}) AS {name}"
            for name in SOURCE_FIELDS
        ]
    )


class Portal(Protocol):
    """The source interface required by the loaders."""

    def pages(
        self, window: CreationWindow, page_size: int, name: str | None = None
    ) -> DataFrame:
        """Return one row per page, with source records in ``records`` ordered by creation time.

        Each page gets three attempts. A portal may resume a failed pull with the same ``name``.
        """


@dataclass(frozen=True)
class TablePortal:
    """A portal backed by a table, such as a bulk export.

    ``read_page`` runs on the executors and converts one page of table rows into records. If it
    raises ``OSError``, only that page is retried, once after each delay in ``retry_waits``.
    """

    records: DataFrame
    read_page: Callable[[pa.Table], pa.Table] = pa.Table.combine_chunks
    retry_waits: tuple[float, ...] = RETRY_BACKOFF_SECONDS

    def pages(
        self, window: CreationWindow, page_size: int, name: str | None = None
    ) -> DataFrame:
        """Repartition the window's records on page boundaries and paginate them in parallel.

        ``unique_key`` breaks creation time ties, so no record is skipped or repeated across pages.
        """
        read_page = self.read_page
        retry_waits = self.retry_waits

        def read_with_retries(rows: pa.Table) -> pa.Table:
            for delay in retry_waits:
                try:
                    return read_page(rows)
                except OSError:
                    time.sleep(delay)
            return read_page(rows)

        def build_page(rows: pa.Table) -> pa.RecordBatch:
            records = read_with_retries(rows).to_struct_array().combine_chunks()
            records_col = pa.ListArray.from_arrays([0, len(records)], records)
            return pa.record_batch({"records": records_col})

        def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            remainder = []
            for batch in batches:
                rows = pa.Table.from_batches([*remainder, batch])
                cutoff = len(rows) - len(rows) % page_size
                yield from (
                    build_page(rows.slice(i, page_size))
                    for i in range(0, cutoff, page_size)
                )
                remainder = rows.slice(cutoff).to_batches()
            if any(map(len, remainder)):
                yield build_page(pa.Table.from_batches(remainder))

        filtered = conform_to_source_schema(self.records).filter(window.holds())
        timestamped = filtered.withColumn(
            "created_at", F.unix_micros(read_time("created_date"))
        )
        partitioned = repartition_on_page_boundaries(
            timestamped, ["created_at", "unique_key"], page_size
        ).drop("created_at")
        return partitioned.mapInArrow(
            paginate, StructType().add("records", ArrayType(SOURCE_RECORD))
        )
