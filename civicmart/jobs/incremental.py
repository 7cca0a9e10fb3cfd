"""Incremental upserts for the fact table and the location dimension.

Rows reach the raw log out of load-time order, so a watermark alone cannot identify new rows.
Instead, each table keeps a ledger of the number of rows merged per load time. The log is
append-only, so a load has new rows if and only if its count has changed, and counting scans only
one column. The requests in those loads are restaged from the earliest changed load onward, so a
late-arriving row never overwrites a newer one and tie-breaking considers all tied rows.

The ledger is published last. A merge interrupted before then is safe to retry, as it is idempotent.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from civicmart.functions.times import format_timestamp_label
from civicmart.operators.changes import (
    DELETED,
    apply_changes,
    compute_changes,
    filter_by_changed_keys,
)
from civicmart.operators.skew import lookup_join
from civicmart.plans.dimensions import PLACEMENT, dim_location
from civicmart.plans.facts import FACT_ATTRIBUTES, fact_changes
from civicmart.plans.staging import filter_by_load_time, stage_requests
from civicmart.schemas import LOCATION
from civicmart.session import checkpoint
from civicmart.sources.layouts import load_date_filter
from civicmart.sources.warehouse import FULL, Draft, Table, Warehouse

FACT_TABLE = "fct_requests_incremental"
LOCATIONS_TABLE = "dim_location_incremental"
PLACEMENTS_TABLE = "request_placements"
LEDGER_SUFFIX = "_merged_loads"

_LABEL_PREFIX = "until-"
_EPOCH = datetime.fromtimestamp(0, UTC)
_REQUEST_KEY = ["unique_key"]


@dataclass(frozen=True)
class _Increment:
    rows: DataFrame
    label: str
    ledger: Draft

    def publish(self, merged: Draft) -> None:
        merged.publish(self.label)
        self.ledger.publish(self.label)


def get_merge_watermark(table: Table) -> datetime | None:
    """Return the exclusive upper bound on merged load times, or None before the first merge."""
    labels = table.labels()
    return (
        datetime.fromisoformat(labels[-1].removeprefix(_LABEL_PREFIX))
        if labels
        else None
    )


def upsert_fact(
    raw: DataFrame | Table, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Merge loads before ``until`` (default: all) into a fact table with one row per request.

    Inserts newly qualifying requests, updates changed ones and deletes those that no longer
    qualify. If ``raw`` is a ``Table``, it is read with partition pruning.
    """
    increment = _prepare_next_increment(raw, warehouse, FACT_TABLE, until)
    if increment is None:
        return
    changes = fact_changes(stage_requests(increment.rows, FACT_ATTRIBUTES))
    increment.publish(warehouse.table(FACT_TABLE).draft_merge(changes, _REQUEST_KEY))


def upsert_locations(
    raw: DataFrame | Table, warehouse: Warehouse, until: datetime | None = None
) -> None:
    """Merge loads before ``until`` (default: all) into the location dimension.

    When a correction changes a request's address, the old address must be recomputed from its
    remaining requests. A second table therefore stores each request's address and coordinates, so
    that only the addresses affected by an increment are recomputed.
    """
    dimension = warehouse.table(LOCATIONS_TABLE)
    placements = warehouse.table(PLACEMENTS_TABLE)
    increment = _prepare_next_increment(raw, warehouse, PLACEMENTS_TABLE, until)
    if increment is None:
        return
    staged = stage_requests(increment.rows, (*LOCATION, *PLACEMENT)).drop("_loaded_at")
    if not placements.exists():
        draft = placements.draft(staged, FULL)
        dimension.replace(dim_location(draft.read()))
        increment.publish(draft)
        return

    upserts = checkpoint(staged.withColumn(DELETED, F.lit(False)))
    existing = placements.read()
    replaced = filter_by_changed_keys(existing, upserts, "unique_key")
    # Include superseded rows: an interrupted merge may have written their address to the dimension.
    affected = checkpoint(
        replaced.select(*LOCATION).union(increment.rows.select(*LOCATION)).distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup_join(df, affected, LOCATION, "left_semi", null_safe=True)

    members = dim_location(
        apply_changes(filter_affected(existing), upserts, _REQUEST_KEY)
    )
    changes = compute_changes(filter_affected(dimension.read()), members, LOCATION)
    dimension.merge(changes, LOCATION)
    increment.publish(placements.draft_merge(upserts, _REQUEST_KEY))


def _prepare_next_increment(
    raw: DataFrame | Table,
    warehouse: Warehouse,
    table_name: str,
    until: datetime | None,
) -> _Increment | None:
    watermark = get_merge_watermark(warehouse.table(table_name))
    until = until and max(until, watermark or until)
    ledger = warehouse.table(table_name + LEDGER_SUFFIX)
    draft, load_range = _write_ledger_draft(
        _read_loads_between(raw, None, until), ledger, afresh=watermark is None
    )
    if load_range is None and watermark is not None:
        return None

    earliest, latest = load_range or (_EPOCH, _EPOCH)
    until = until or max(latest + timedelta(microseconds=1), watermark or latest)
    rows = _read_loads_between(raw, earliest, until)
    if watermark is not None and earliest < watermark:
        changed_loads = draft.read().filter("has_grown").select("_loaded_at")
        affected_keys = lookup_join(
            rows, changed_loads, ["_loaded_at"], "left_semi"
        ).select(*_REQUEST_KEY)
        rows = filter_by_changed_keys(
            rows, checkpoint(affected_keys.distinct()), "unique_key"
        )
    return _Increment(rows, _LABEL_PREFIX + format_timestamp_label(until), draft)


def _write_ledger_draft(
    raw: DataFrame, ledger: Table, afresh: bool
) -> tuple[Draft, list[datetime] | None]:
    """Write the next ledger draft; return it with the min and max load time of unmerged rows."""
    counts = raw.groupBy("_loaded_at").agg(F.count("*").alias("raw_rows"))
    merged = ledger.read() if ledger.exists() and not afresh else counts.limit(0)
    compared = counts.join(
        merged.selectExpr("_loaded_at", "raw_rows merged"), "_loaded_at", "left"
    )
    entries = compared.selectExpr(
        *counts.columns, "NOT raw_rows <=> merged AS has_grown"
    )

    changed_micros = F.expr("if(has_grown, unix_micros(_loaded_at), NULL)")
    observation = Observation()
    observed = entries.observe(
        observation,
        F.min(changed_micros).alias("first"),
        F.max(changed_micros).alias("last"),
    )
    draft = ledger.draft(observed, FULL)
    bounds = observation.get["first"], observation.get["last"]
    return draft, (
        None
        if None in bounds
        else [_EPOCH + timedelta(microseconds=micros) for micros in bounds]
    )


def _read_loads_between(
    raw: DataFrame | Table, start: datetime | None, end: datetime | None
) -> DataFrame:
    df = raw.read(load_date_filter(start, end)) if isinstance(raw, Table) else raw
    return filter_by_load_time(df, start, end)
