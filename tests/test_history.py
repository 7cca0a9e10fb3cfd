"""Tests for incremental status snapshots (SCD Type 2 history)."""

import pytest

from civicmart.functions.times import HOUR
from civicmart.history import HISTORY_TABLE
from civicmart.history.integrity import find_integrity_violations
from civicmart.history.repair import repair_history
from civicmart.history.snapshots import replay_history, take_snapshot
from civicmart.plans.staging import filter_by_load_time, stage_requests
from tests.failures import Crash, crash_before_publishing
from tests.rows import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    THREE_LOAD_REQUESTS,
    assert_same_frame,
    create_df,
    create_history_df,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)


@pytest.fixture
def history(warehouse):
    return warehouse.table(HISTORY_TABLE)


def create_staged_df(spark, *rows):
    return stage_requests(create_raw_df(spark, rows))


def test_incremental_snapshots_produce_valid_history_matching_replay(spark, history):
    raw_df = create_raw_df(spark, THREE_LOAD_REQUESTS)
    snapshot_times = [load + HOUR for load in (LOAD_1, LOAD_2, LOAD_3)]
    for as_of in snapshot_times:
        take_snapshot(
            stage_requests(filter_by_load_time(raw_df, end=as_of)), history, as_of
        )

    versions = history.read()
    assert (versions.count(), versions.filter("valid_to IS NULL").count()) == (11, 7)
    assert to_sorted_tuples(
        versions.filter("unique_key = '5'"), "valid_from", "valid_to", "status"
    ) == [
        (snapshot_times[0], snapshot_times[1], "Open"),
        (snapshot_times[1], snapshot_times[2], "Closed"),
        (snapshot_times[2], None, "Open"),
    ]
    assert find_integrity_violations(versions).isEmpty()
    runs = create_df(spark, "snapshot_at timestamp", zip(snapshot_times))
    assert_same_frame(replay_history(raw_df, runs), versions)


def test_snapshot_ignores_non_status_changes(spark, history):
    take_snapshot(
        create_staged_df(
            spark,
            make_raw_request(1),
            make_raw_request(2, status=None),
            make_raw_request(3),
        ),
        history,
        LOAD_1,
    )
    before_df = history.read()
    redated_request = make_raw_request(1, LOAD_2, created_date="2026-01-01")
    take_snapshot(
        create_staged_df(
            spark, redated_request, make_raw_request(2, LOAD_2, status=None)
        ),
        history,
        LOAD_2,
    )
    assert_same_frame(history.read(), before_df)
    assert history.read_part(history.labels()[-1]).isEmpty()


def test_snapshot_is_idempotent_and_rejects_earlier_timestamps(spark, history):
    take_snapshot(create_staged_df(spark, make_raw_request(1)), history, LOAD_2)
    take_snapshot(
        create_staged_df(spark, make_raw_request(1, status="Closed")), history, LOAD_2
    )
    with pytest.raises(ValueError, match="lies before"):
        take_snapshot(
            create_staged_df(spark, make_raw_request(1, status="Closed")),
            history,
            LOAD_1,
        )
    assert to_sorted_tuples(history.read(), "status") == [("Open",)]


def test_interrupted_snapshot_preserves_previous_history(spark, history):
    take_snapshot(create_staged_df(spark, make_raw_request(1)), history, LOAD_1)
    closed_df = create_staged_df(spark, make_raw_request(1, status="Closed"))
    with crash_before_publishing(HISTORY_TABLE), pytest.raises(Crash):
        take_snapshot(closed_df, history, LOAD_2)
    assert to_sorted_tuples(history.read(), "status", "valid_to") == [("Open", None)]

    take_snapshot(closed_df, history, LOAD_2)
    assert to_sorted_tuples(history.read(), "status", "valid_to") == [
        ("Closed", None),
        ("Open", LOAD_2),
    ]


def test_repaired_history_is_valid_and_accepts_later_snapshots(spark, history):
    stored_versions = [
        (0, None, "Open"),
        (0, None, "Open"),
        (1, 1, "Open"),
        (2, 3, None),
        (3, 9, "Open"),
    ]
    corrupt_df = create_history_df(
        spark, [("1", *version) for version in stored_versions]
    )
    repaired_df = repair_history(corrupt_df, history)
    assert to_sorted_tuples(
        repaired_df, "valid_from", "valid_to", "status", "stored_rows", "repaired"
    ) == [
        (LOAD_1, LOAD_1 + 2 * HOUR, "Open", 3, True),
        (LOAD_1 + 2 * HOUR, LOAD_1 + 3 * HOUR, None, 1, False),
        (LOAD_1 + 3 * HOUR, None, "Open", 1, True),
    ]
    take_snapshot(
        create_staged_df(spark, make_raw_request(1, status="Closed")), history, LOAD_2
    )
    assert history.read_part(history.labels()[-1]).count() == 2
    assert (
        history.read().count() == 4
        and find_integrity_violations(history.read()).isEmpty()
    )
