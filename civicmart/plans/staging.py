"""Staging: the latest loaded version of each request, with typed timestamps and coordinates."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.parsing import read_number, read_time
from civicmart.functions.text import standard_spelling
from civicmart.operators.ranking import max_row_per_group
from civicmart.operators.sequences import PartitionedSequences, keep_greatest
from civicmart.schemas import VALUE_FIELDS

# Raw fields that pass through staging unchanged.
TEXT_ATTRIBUTES = (
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "incident_address",
    "city",
    "community_board",
    "council_district",
    "status",
)


class FieldParser(NamedTuple):
    """The raw source field of a typed column and the function that parses it."""

    field: str
    read: Callable[[str], Column]


TYPED_ATTRIBUTES = {
    "latitude": FieldParser("latitude", read_number),
    "longitude": FieldParser("longitude", read_number),
    "created_at": FieldParser("created_date", read_time),
    "closed_at": FieldParser("closed_date", read_time),
    "due_at": FieldParser("due_date", read_time),
}

ATTRIBUTES = (*TEXT_ATTRIBUTES, *TYPED_ATTRIBUTES)

# Deduplication keeps the packed row that sorts highest by these columns for each request.
DEDUP_ORDER = ("_loaded_at", "fields")


def stage_requests(
    raw: DataFrame, attributes: Sequence[str] = ATTRIBUTES, strict: bool = False
) -> DataFrame:
    """Return one row per request with ``unique_key``, the given attributes and ``_loaded_at``.

    Selecting fewer attributes narrows the scan and shuffle without changing the values. Unparseable
    values become null; with ``strict`` they fail the job, unless their row is superseded.
    """
    return cast_requests(
        get_latest_raw_rows(raw, raw_fields(attributes)), attributes, strict
    )


def get_latest_raw_rows(
    raw: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Deduplicate the raw log, keeping the most recently loaded row for each request.

    The row is kept as a whole, so a newer null replaces an older value.
    """
    latest = max_row_per_group(pack_fields(raw, fields), ["unique_key"], DEDUP_ORDER)
    return latest.select(
        "unique_key", *[f"fields.{name}" for name in fields], "_loaded_at"
    )


def build_load_sequences(
    raw: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> PartitionedSequences:
    """Return each request's packed rows in load order, deduplicated by load timestamp."""
    packed = pack_fields(raw, fields)
    return PartitionedSequences.of(
        packed, ["unique_key"], ["_loaded_at"], keep_greatest(["fields"])
    )


def pack_fields(raw: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Select ``unique_key``, ``_loaded_at`` and a ``fields`` struct that breaks ties within a load.

    A single struct is also faster than many separate columns in sorts and windows.
    """
    return raw.select(
        "unique_key", "_loaded_at", F.struct(*tie_break_fields(fields)).alias("fields")
    )


def tie_break_fields(fields: Iterable[str]) -> Sequence[str]:
    """Return the fields needed to break ties within a load when selecting ``fields``.

    Rows are compared field by field in schema order and the greatest is kept. Rows that match up
    to the last requested field are interchangeable, so later fields can be pruned.
    """
    return VALUE_FIELDS[: max(map(VALUE_FIELDS.index, fields), default=0) + 1]


def raw_fields(attributes: Iterable[str]) -> list[str]:
    """Map staged attributes to their raw source fields."""
    return [
        TYPED_ATTRIBUTES[name].field if name in TYPED_ATTRIBUTES else name
        for name in attributes
    ]


def required_raw_columns(attributes: Iterable[str]) -> tuple[str, ...]:
    """Return all raw columns that staging reads for these attributes."""
    return ("unique_key", "_loaded_at", *tie_break_fields(raw_fields(attributes)))


def cast_requests(
    df: DataFrame, attributes: Sequence[str] = ATTRIBUTES, strict: bool = False
) -> DataFrame:
    """Cast raw rows to the staging schema. Columns that need no cast pass through unchanged."""
    typed_cols = [name for name in attributes if name in TYPED_ATTRIBUTES]
    if typed_cols:
        passthrough_cols = [name for name in attributes if name not in typed_cols]
        parsed = F.struct(
            *[_parse_attribute(name, strict).alias(name) for name in typed_cols]
        )
        # The generator ensures each value is parsed once. With a plain projection, the optimizer
        # would duplicate the parsing expression in every downstream filter.
        df = df.select(
            "unique_key", "_loaded_at", *passthrough_cols, F.inline(F.array(parsed))
        )
    return df.select("unique_key", *attributes, "_loaded_at")


def standardize(staged: DataFrame) -> DataFrame:
    """Upper-case and trim text attributes so that variants map to the same dimension member."""
    text_cols = [name for name in TEXT_ATTRIBUTES if name in staged.columns]
    return staged.withColumns({name: standard_spelling(name) for name in text_cols})


def filter_by_load_time(
    raw: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return rows with ``start <= _loaded_at < end``. A bound of None is not applied."""
    if start is not None:
        raw = raw.filter(F.col("_loaded_at") >= start)
    return raw if end is None else raw.filter(F.col("_loaded_at") < end)


def _parse_attribute(name: str, strict: bool) -> Column:
    field, parse = TYPED_ATTRIBUTES[name]
    if not strict:
        return parse(field)
    message = F.format_string(
        f"Unreadable {field} '%s' in request %s", field, "unique_key"
    )
    return F.coalesce(parse(field), F.when(F.isnotnull(field), F.raise_error(message)))
