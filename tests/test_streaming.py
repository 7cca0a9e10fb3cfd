"""Test streaming jobs batch by batch, including late-arriving rows and mid-batch crashes."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from civicmart.ingest.landing import QUARANTINE_TABLE
from civicmart.operators.changes import DELETED
from civicmart.schemas import API_PAGES, RAW_REQUESTS
from civicmart.sources.warehouse import APPEND, Warehouse
from civicmart.streaming.bursts import LocationBursts
from civicmart.streaming.ingest import LoadMonitor, PageIngest
from civicmart.streaming.lifecycle import OverdueAlerts, StatusHistory
from civicmart.streaming.marts import DailyKpis, FactUpsert
from tests.failures import crash_before_publishing
from tests.rows import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    parse_utc,
    create_df,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)


def append_and_run_job(job, *rows, schema=RAW_REQUESTS, crash_at: str | None = None):
    """Append rows to the job's source, run it from its checkpoint and return its result."""
    source_table = job.warehouse.table("source")
    source_table.append(create_df(job.warehouse.spark, schema, rows))
    if crash_at:
        expect_crash = pytest.raises(StreamingQueryException, match="Crash")
        with crash_before_publishing(crash_at), expect_crash:
            job.start(source_table.read_stream(schema)).awaitTermination()
    job.start(source_table.read_stream(schema)).awaitTermination()
    return job.result()


def test_page_ingest_deduplicates_redelivered_pages(warehouse):
    def make_page(page_id, body):
        return page_id, 1, 0, 10, 1, 200, LOAD_1, body

    job = PageIngest(warehouse)
    first_page = make_page(1, '[{"unique_key": "1"}]')
    append_and_run_job(
        job, first_page, make_page(2, "["), schema=API_PAGES, crash_at=job.name
    )
    raw_df = append_and_run_job(
        job,
        first_page,
        make_page(2, "["),
        make_page(3, first_page[-1]),
        schema=API_PAGES,
    )
    assert to_sorted_tuples(raw_df, "unique_key") == [("1",), ("1",)]
    assert to_sorted_tuples(warehouse.read(QUARANTINE_TABLE), "page_id") == [(2,)]


def test_fact_upsert_keeps_latest_load_regardless_of_arrival_order(warehouse):
    job = FactUpsert(warehouse)
    fact_df = append_and_run_job(
        job, make_raw_request(1, LOAD_2, closed_date="2026-03-13"), make_raw_request(2)
    )
    assert to_sorted_tuples(fact_df, "unique_key", "is_resolved") == [
        ("1", True),
        ("2", False),
    ]

    fact_df = append_and_run_job(
        job,
        make_raw_request(1),
        make_raw_request(2, LOAD_2, borough=None),
        make_raw_request(3),
        crash_at=job.name,
    )
    assert to_sorted_tuples(fact_df, "unique_key", "is_resolved") == [
        ("1", True),
        ("3", False),
    ]


def test_daily_kpis_retract_contributions_of_superseded_versions(warehouse):
    job = DailyKpis(warehouse)
    append_and_run_job(
        job,
        make_raw_request(1, closed_date="2026-03-13"),
        make_raw_request(2),
        make_raw_request(3, borough="GONE"),
    )
    moved_row = make_raw_request(1, LOAD_2, borough="CORVANE")
    incomplete_row = make_raw_request(3, LOAD_2, borough=None)
    kpis_df = append_and_run_job(
        job, moved_row, incomplete_row, crash_at=f"{job.name}_contributions"
    )
    assert to_sorted_tuples(kpis_df.drop("full_date")) == [
        ("BRELLOW", 1, 0, None),
        ("CORVANE", 1, 0, None),
    ]


def test_load_monitor_counts_late_rows_once_in_their_window_and_ignores_drafts(
    spark, warehouse
):
    job = LoadMonitor(warehouse)
    append_and_run_job(job, make_raw_request(1), make_raw_request(1, LOAD_3))
    warehouse.table("source").draft(create_raw_df(spark, [make_raw_request(9)]), APPEND)
    window_max_time = parse_utc("2026-03-13T06:59:59.999999")
    windows_df = append_and_run_job(
        job,
        make_raw_request(1),
        make_raw_request(2, window_max_time, agency=None),
        crash_at=job.name,
    )
    assert to_sorted_tuples(windows_df) == [
        (LOAD_1, 3, 2, 1, window_max_time),
        (LOAD_3, 1, 1, 0, LOAD_3),
    ]


def test_late_load_updates_status_history(warehouse):
    job = StatusHistory(warehouse)
    columns = ("valid_from", "valid_to", "status")
    assert to_sorted_tuples(
        append_and_run_job(job, make_raw_request(1, LOAD_3)), *columns
    ) == [(LOAD_3, None, "Open")]
    assert to_sorted_tuples(append_and_run_job(job, make_raw_request(1)), *columns) == [
        (LOAD_1, None, "Open")
    ]
    assert to_sorted_tuples(
        append_and_run_job(
            job, make_raw_request(1, LOAD_2, status=None), crash_at=job.name
        ),
        *columns,
    ) == [
        (LOAD_1, LOAD_2, "Open"),
        (LOAD_2, LOAD_3, None),
        (LOAD_3, None, "Open"),
    ]


def test_batch_merges_only_versions_adjacent_to_its_loads(warehouse):
    def make_load(day, status):
        return make_raw_request(1, parse_utc(f"2026-03-{day:02}"), status=status)

    job = StatusHistory(warehouse)
    append_and_run_job(
        job, *(make_load(day, f"Step {day // 4}") for day in range(4, 31, 2))
    )
    with patch.object(
        job.table, "draft_merge", wraps=job.table.draft_merge
    ) as merge_spy:
        history_df = append_and_run_job(
            job, make_load(11, "Step 3"), make_load(20, "Step 9"), crash_at=job.name
        )
    changes_df, _ = merge_spy.call_args.args
    assert to_sorted_tuples(
        changes_df.selectExpr("day(valid_from)", "day(valid_to)", DELETED)
    ) == [
        (8, 11, False),
        (11, 16, False),
        (12, 16, True),
        (16, 20, False),
        (20, 22, False),
        (22, 24, False),
    ]
    start_days = [start.day for (start,) in to_sorted_tuples(history_df, "valid_from")]
    assert start_days == [4, 8, 11, 16, 20, 22, 24, 28]


def test_untracked_columns_break_ties_within_a_load(any_spark, tmp_path):
    job = StatusHistory(Warehouse(any_spark, str(tmp_path)))
    history_df = append_and_run_job(
        job,
        make_raw_request(1, descriptor="B", status="Assigned"),
        make_raw_request(1, descriptor="A", status="Pending"),
        make_raw_request(2, descriptor="A"),
        make_raw_request(3),
        make_raw_request(4, created_date="2026-03-11", descriptor="A"),
    )
    expected_statuses = [("1", "Assigned"), ("2", "Open"), ("3", "Open"), ("4", "Open")]
    assert to_sorted_tuples(history_df, "unique_key", "status") == expected_statuses

    history_df = append_and_run_job(
        job,
        make_raw_request(1, descriptor=None, status="Pending"),
        make_raw_request(2, descriptor="B", status=None),
        make_raw_request(4, created_date="2026-03-10", descriptor="B"),
        crash_at=job.name,
    )
    assert to_sorted_tuples(
        history_df.selectExpr("unique_key", "status", "day(created_at)")
    ) == [
        ("1", "Assigned", 12),
        ("2", None, 12),
        ("3", "Open", 12),
        ("4", "Open", 11),
    ]


def test_large_batch_raises_one_alert_per_unchanged_overdue_request(
    large_spark, tmp_path
):
    job = OverdueAlerts(Warehouse(large_spark, str(tmp_path)))
    due_fields = {"due_date": "2026-03-14"}
    append_and_run_job(
        job, make_raw_request(1, **due_fields), make_raw_request(2, **due_fields)
    )
    alerts_df = append_and_run_job(
        job, make_raw_request(1, descriptor=None), make_raw_request(3, LOAD_3)
    )
    assert to_sorted_tuples(alerts_df, "unique_key") == [("1",), ("2",)]


def test_alert_is_raised_when_overdue_and_cleared_or_retracted_on_closure(warehouse):
    job = OverdueAlerts(warehouse)
    due_fields = {"due_date": "2026-03-14T12:00:00"}
    columns = ("unique_key", "alert_at", "cleared_at")
    due_at = parse_utc(due_fields["due_date"])
    assert append_and_run_job(
        job, make_raw_request(1, **due_fields), make_raw_request(2, **due_fields)
    ).isEmpty()

    alerts_df = append_and_run_job(job, make_raw_request(9, LOAD_3), crash_at=job.name)
    assert to_sorted_tuples(alerts_df, *columns) == [
        ("1", due_at, None),
        ("2", due_at, None),
    ]

    closed_fields = {**due_fields, "closed_date": "2026-03-14"}
    alerts_df = append_and_run_job(
        job,
        make_raw_request(1, LOAD_3, **closed_fields),
        make_raw_request(2, LOAD_2, **closed_fields),
    )
    assert to_sorted_tuples(alerts_df, *columns) == [("1", due_at, LOAD_3)]


def test_late_call_merges_two_bursts_and_reload_is_deduplicated(warehouse):
    def make_call(hour, loaded_at=LOAD_1):
        return make_raw_request(
            hour, loaded_at, created_date=f"2026-03-12T{hour:02}:00:00"
        )

    job = LocationBursts(warehouse)
    columns = ("first_call", "last_call", "calls")
    bursts_df = append_and_run_job(
        job, make_call(0), make_call(1), make_call(13), make_call(14), make_call(15)
    )
    assert to_sorted_tuples(bursts_df, *columns) == [
        (parse_utc("2026-03-12T13:00"), parse_utc("2026-03-12T15:00"), 3)
    ]

    bursts_df = append_and_run_job(
        job, make_call(7), make_call(13, LOAD_2), crash_at=job.name
    )
    assert to_sorted_tuples(bursts_df, *columns) == [
        (parse_utc("2026-03-12T00:00"), parse_utc("2026-03-12T15:00"), 6)
    ]


def test_read_stream_rejects_overwritten_table(spark, warehouse):
    warehouse.publish_table("source", create_raw_df(spark, []))
    with pytest.raises(ValueError, match="append-only"):
        warehouse.table("source").read_stream(RAW_REQUESTS)
