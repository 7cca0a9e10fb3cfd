"""Backfill the raw table from the source in resumable chunks."""

import logging
import uuid
from collections.abc import Iterator
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from civicmart.functions.times import start_of_day
from civicmart.sources.pages import PAGE_SIZE
from civicmart.sources.portal import CreationWindow, LoadError, Portal
from civicmart.sources.warehouse import APPEND, Draft, Table

CHUNK_DAYS = 30
_OPEN_END_LABEL = "end"

log = logging.getLogger(__name__)


def backfill(
    portal: Portal,
    raw_table: Table,
    since: date,
    clock: datetime,
    page_size: int = PAGE_SIZE,
    *,
    name: str | None = None,
    stop_at: date | None = None,
    piece_days: int = CHUNK_DAYS,
) -> int:
    """Append records created on or after ``since`` to ``raw_table``, with ``clock`` as load time.

    Each chunk of ``piece_days`` days is published atomically, under a label that records the
    pull's progress. Progress and data are therefore committed together, and a rerun loads only
    the missing chunks. To reload the same dates, pass a ``name`` from ``generate_pull_name``.
    ``stop_at`` is an exclusive upper bound on the creation date for this attempt.

    Returns the number of rows appended. Raises ``LoadError`` if a record has no key or the
    entire pull is empty.
    """
    name = name or f"since-{since}"
    resume_point = _get_resume_point(raw_table, name)
    if resume_point == _OPEN_END_LABEL:
        return 0

    appended_count = 0
    start = date.fromisoformat(resume_point) if resume_point else since
    for window in _iter_chunk_windows(
        start, stop_at, clock, timedelta(days=piece_days)
    ):
        draft, row_count = _write_chunk_draft(
            to_raw_records(portal.pages(window, page_size, name), clock), raw_table
        )
        appended_count += row_count
        # Don't commit progress until records are found, so a retry rechecks the empty windows.
        if appended_count or resume_point:
            draft.publish(f"{name}.{window.end or _OPEN_END_LABEL}")
            log.info(
                "Pull %s has loaded %s; %d rows so far", name, window, appended_count
            )
        elif window.end is None:
            raise LoadError(f"The source has no records created since {since}")
    return appended_count


def generate_pull_name() -> str:
    """Return a unique pull name, so that a backfill refetches everything instead of resuming."""
    return f"pull-{uuid.uuid4().hex}"


def to_raw_records(pages_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Explode pages into one row per record and add the load timestamp."""
    return pages_df.select(F.inline("records"), F.lit(loaded_at).alias("_loaded_at"))


def _get_resume_point(raw_table: Table, name: str) -> str | None:
    """Return the end of the pull's last published chunk, or None if there is none."""
    parsed_labels = (label.rpartition(".") for label in reversed(raw_table.labels()))
    return next((end for pull_name, _, end in parsed_labels if pull_name == name), None)


def _iter_chunk_windows(
    start: date, stop_at: date | None, clock: datetime, chunk_duration: timedelta
) -> Iterator[CreationWindow]:
    """Yield consecutive creation date windows.

    Without ``stop_at``, the window that reaches ``clock`` is open-ended to include future-dated
    records.
    """
    if chunk_duration.days < 1:
        raise ValueError("A piece is at least one day long")
    while stop_at is None or start < stop_at:
        end = min(start + chunk_duration, stop_at or date.max)
        if stop_at is None and start_of_day(end) > clock:
            yield CreationWindow(start)
            return
        yield CreationWindow(start, end)
        start = end


def _write_chunk_draft(chunk_df: DataFrame, raw_table: Table) -> tuple[Draft, int]:
    """Write a chunk as an unpublished draft, counting rows and checking for null keys in one pass."""
    observation = Observation()
    observed_df = chunk_df.observe(
        observation, F.count("*").alias("total"), F.count("unique_key").alias("keyed")
    )
    draft = raw_table.draft(observed_df, APPEND)
    row_count = observation.get["total"]
    key_count = observation.get["keyed"]
    if key_count < row_count:
        raise LoadError(
            f"{row_count - key_count} of {row_count} records have no unique_key"
        )
    return draft, row_count
