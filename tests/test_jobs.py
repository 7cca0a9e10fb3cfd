"""Tests for the output and failure recovery of builds, daily runs and incremental merges."""

from datetime import date

import pytest

from civicmart.functions.times import DAY, HOUR
from civicmart.history import HISTORY_TABLE
from civicmart.ingest import RAW_TABLE
from civicmart.ingest.backfill import backfill
from civicmart.jobs import build, incremental
from civicmart.jobs.ci import evaluate_candidate
from civicmart.jobs.daily import Step, run_daily
from civicmart.plans import FACT, MARTS, STAGING
from civicmart.plans.dimensions import dim_location
from civicmart.plans.facts import fact_from_raw
from civicmart.plans.staging import stage_requests, standardize
from civicmart.quality.alerts import ALERTS_TABLE, alert_history
from civicmart.quality.key_tests import (
    NON_NEGATIVE_RESOLUTION,
    RESULTS_TABLE,
    read_report,
)
from civicmart.sources.portal import TablePortal
from civicmart.sources.warehouse import Warehouse
from tests.failures import Crash, crash_before_publishing
from tests.rows import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    THREE_LOAD_REQUESTS,
    assert_same_frame,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)


def test_rebuild_replaces_models_and_staging_view(spark, warehouse):
    build.build_star_schema(
        create_raw_df(spark, [make_raw_request(99, agency="OLD")]), warehouse
    )
    build.build_star_schema(create_raw_df(spark, THREE_LOAD_REQUESTS * 2), warehouse)
    assert dict(
        to_sorted_tuples(build.summarize_models(warehouse), "model", "row_count")
    ) == {
        STAGING: 7,
        "dim_agency": 3,
        "dim_complaint_type": 4,
        "dim_location": 4,
        "dim_date": 7305,
        FACT: 4,
    }
    assert spark.table(warehouse.view_name(STAGING)).count() == 7


def test_two_targets_keep_separate_views(spark, tmp_path):
    targets = [Warehouse(spark, str(tmp_path / subdir / "marts")) for subdir in "ab"]
    for key, target in enumerate(targets):
        build.publish_staging(
            stage_requests(create_raw_df(spark, [make_raw_request(key)])), target
        )
    views = [spark.table(target.view_name(STAGING)) for target in targets]
    assert [to_sorted_tuples(view, "unique_key") for view in views] == [
        [("0",)],
        [("1",)],
    ]


def test_custom_test_raises_and_clears_alert_once(spark, warehouse):
    def run_build(label: str, closed_date: str) -> bool:
        staged_df = stage_requests(
            create_raw_df(
                spark,
                [make_raw_request(1, closed_date=closed_date), make_raw_request(2)],
            )
        )
        custom_tests = [NON_NEGATIVE_RESOLUTION]
        return build.build_and_test(
            staged_df, warehouse, label, custom_tests=custom_tests
        ).passed

    one_hour_early = "2026-03-12T09:59:00"
    under_one_hour_early = "2026-03-12T09:59:01"
    with crash_before_publishing(ALERTS_TABLE), pytest.raises(Crash):
        run_build("a", one_hour_early)
    passed = [run_build(label, one_hour_early) for label in "aab"] + [
        run_build("c", under_one_hour_early)
    ]
    assert passed == [False, False, False, True]
    assert to_sorted_tuples(
        warehouse.read(ALERTS_TABLE), "build", "test", "failures", "alert"
    ) == [
        ("a", "non_negative", 1, "raised"),
        ("c", "non_negative", 0, "cleared"),
    ]
    assert to_sorted_tuples(
        alert_history(warehouse).dropna(), "build_no", "build_passed", "alert"
    ) == [
        (1, False, "raised"),
        (2, False, "standing"),
        (3, True, "cleared"),
    ]


def test_failed_dimension_test_preserves_last_valid_fact_table(spark, warehouse):
    valid_df = stage_requests(create_raw_df(spark, [make_raw_request(1)]))
    invalid_df = stage_requests(
        create_raw_df(
            spark, [make_raw_request(1), make_raw_request(2, agency_name="Renamed")]
        )
    )
    results = []
    for staged_df in (invalid_df, valid_df, invalid_df):
        results.append(build.build_and_test(staged_df, warehouse, gate=True))
        build.log_build(warehouse, results[-1])

    assert [result.passed for result in results] == [False, True, False]
    assert to_sorted_tuples(warehouse.read(FACT), "unique_key") == [("1",)]
    assert to_sorted_tuples(
        warehouse.read(build.BUILD_LOG_TABLE).filter(f"model = '{FACT}'")
    ) == [
        (1, FACT, "skipped", None, None),
        (2, FACT, "passed", 0, 1),
        (3, FACT, "skipped", None, 1),
    ]
    assert to_sorted_tuples(
        read_report(warehouse, results[2].label).filter("NOT passed")
    ) == [("dim_agency", "agency_key", "unique", 1, False)]


def test_candidate_evaluation_does_not_modify_production(spark, warehouse, tmp_path):
    raw_df = create_raw_df(
        spark,
        [make_raw_request(1), make_raw_request(2, agency="cpw", agency_name="Police")],
    )
    build.build_star_schema(raw_df, warehouse)
    files_before = sorted((tmp_path / "warehouse").rglob("*"))
    candidate_df = standardize(warehouse.read(STAGING))

    result = evaluate_candidate(
        candidate_df, Warehouse(spark, str(tmp_path / "ci")), warehouse
    )
    assert not result.passed
    assert ("dim_agency", 2, 2, 2, 2, 0, 1) in to_sorted_tuples(result.differences)
    assert sorted((tmp_path / "warehouse").rglob("*")) == files_before
    assert to_sorted_tuples(spark.table(warehouse.view_name(STAGING)), "agency") == [
        ("CPW",),
        ("cpw",),
    ]
    with pytest.raises(ValueError, match="of its own"):
        evaluate_candidate(candidate_df, warehouse, warehouse)


@pytest.fixture(scope="module")
def portal(spark):
    outside_lookback = make_raw_request(3, created_date="2026-03-11T23:59:59.999")
    return TablePortal(
        create_raw_df(
            spark,
            [
                make_raw_request(1),
                make_raw_request(2, descriptor=None),
                outside_lookback,
            ],
        )
    )


@pytest.fixture(scope="module")
def undisturbed(spark, portal):
    warehouse, steps = Warehouse.scratch(spark), []
    assert run_daily(portal, warehouse, LOAD_1, on_step=steps.append).passed
    assert steps == list(Step)
    return warehouse


def test_first_daily_run_creates_warehouse(undisturbed):
    assert to_sorted_tuples(undisturbed.read(RAW_TABLE), "unique_key") == [
        ("1",),
        ("2",),
    ]
    assert to_sorted_tuples(undisturbed.read(FACT), "unique_key") == [("1",)]
    assert to_sorted_tuples(undisturbed.read(HISTORY_TABLE), "valid_from") == [
        (LOAD_1,),
        (LOAD_1,),
    ]


def test_daily_run_recovers_from_crash_at_each_stage(warehouse, portal, undisturbed):
    for table in (
        RAW_TABLE,
        STAGING,
        "dim_location",
        FACT,
        RESULTS_TABLE,
        HISTORY_TABLE,
    ):
        with crash_before_publishing(table), pytest.raises(Crash):
            run_daily(portal, warehouse, LOAD_1)
        assert not warehouse.table(table).exists()
    assert len(run_daily(portal, warehouse, LOAD_1).outcomes) == 22

    for table in (RAW_TABLE, STAGING, *MARTS, RESULTS_TABLE, HISTORY_TABLE):
        assert len(warehouse.table(table).parts()) == 1
        assert_same_frame(warehouse.read(table), undisturbed.read(table))


def test_failed_daily_quality_gate_skips_fact_but_writes_history(spark, warehouse):
    portal = TablePortal(create_raw_df(spark, [make_raw_request(1, agency=None)]))
    result = run_daily(portal, warehouse, LOAD_1, gate=True)
    assert not result.passed and list(result.skipped) == [FACT]
    assert warehouse.read(HISTORY_TABLE).count() == 1


def test_incremental_upserts_match_full_rebuild(spark, warehouse):
    raw_df = create_raw_df(
        spark,
        [
            *THREE_LOAD_REQUESTS,
            make_raw_request(2, LOAD_3, borough=None),
            make_raw_request(3, LOAD_3),
        ],
    )
    for until in (LOAD_2, LOAD_3, LOAD_3, LOAD_2):
        incremental.upsert_fact(raw_df, warehouse, until)
    assert (
        incremental.get_merge_watermark(warehouse.table(incremental.FACT_TABLE))
        == LOAD_3
    )

    with crash_before_publishing(incremental.FACT_TABLE), pytest.raises(Crash):
        incremental.upsert_fact(raw_df, warehouse)
    incremental.upsert_fact(raw_df, warehouse)
    incremental.upsert_fact(raw_df, warehouse)
    assert len(warehouse.table(incremental.FACT_TABLE).parts()) == 3
    assert_same_frame(warehouse.read(incremental.FACT_TABLE), fact_from_raw(raw_df))


def merge_and_assert_matches_rebuild(warehouse: Warehouse) -> None:
    raw_table = warehouse.table(RAW_TABLE)
    incremental.upsert_fact(raw_table, warehouse)
    incremental.upsert_locations(raw_table.read(), warehouse)
    assert_same_frame(
        warehouse.read(incremental.FACT_TABLE), fact_from_raw(raw_table.read())
    )
    rebuilt_locations_df = dim_location(stage_requests(raw_table.read()))
    assert_same_frame(warehouse.read(incremental.LOCATIONS_TABLE), rebuilt_locations_df)


def test_upserts_include_both_backfill_chunks_with_same_load_time(spark, warehouse):
    earlier_request = make_raw_request(
        1, created_date="2026-03-02", incident_address="2 B AVE"
    )
    portal = TablePortal(create_raw_df(spark, [earlier_request, make_raw_request(2)]))
    raw_table = warehouse.table(RAW_TABLE)
    for stop_at in (date(2026, 3, 5), None):
        assert backfill(portal, raw_table, date(2026, 3, 1), LOAD_1, stop_at=stop_at)
        merge_and_assert_matches_rebuild(warehouse)


def test_upserts_deduplicate_late_arriving_rows_against_existing_rows(spark, warehouse):
    raw_table = warehouse.table(RAW_TABLE)
    old_load_time = LOAD_1 - 20 * DAY
    closed_fields = {"closed_date": "2026-03-13", "incident_address": "CLOSED"}
    on_time_rows = [
        make_raw_request(1),
        make_raw_request(2, borough=None),
        make_raw_request(3),
        make_raw_request(4, **closed_fields),
    ]
    raw_table.append(create_raw_df(spark, on_time_rows))
    merge_and_assert_matches_rebuild(warehouse)
    stale_rows = [
        make_raw_request(1, old_load_time, **closed_fields),
        make_raw_request(2, old_load_time),
    ]
    tied_rows = [make_raw_request(3, **closed_fields), make_raw_request(4)]
    raw_table.append(
        create_raw_df(
            spark,
            [
                *stale_rows,
                *tied_rows,
                make_raw_request(5, old_load_time, incident_address="NEW"),
            ],
        )
    )
    merge_and_assert_matches_rebuild(warehouse)
    resolved_by_key = dict(
        to_sorted_tuples(
            warehouse.read(incremental.FACT_TABLE), "unique_key", "is_resolved"
        )
    )
    assert resolved_by_key == {"1": False, "3": True, "4": True, "5": False}


def test_location_upsert_applies_address_changes_after_interruption(spark, warehouse):
    rows = [
        make_raw_request(1, latitude="41"),
        make_raw_request(2, latitude="40"),
        make_raw_request(1, LOAD_2, incident_address="IN PASSING"),
        make_raw_request(1, LOAD_3, incident_address=None),
    ]
    raw_df = create_raw_df(spark, rows)
    incremental.upsert_locations(raw_df, warehouse, LOAD_1 + HOUR)
    with crash_before_publishing(incremental.PLACEMENTS_TABLE), pytest.raises(Crash):
        incremental.upsert_locations(raw_df, warehouse, LOAD_2 + HOUR)
    incremental.upsert_locations(raw_df, warehouse)
    incremental.upsert_locations(raw_df, warehouse)

    locations_df = warehouse.read(incremental.LOCATIONS_TABLE)
    assert to_sorted_tuples(locations_df, "incident_address", "latitude") == [
        ("1 A ST", 40.0),
        (None, 40.1),
    ]
    assert_same_frame(locations_df, dim_location(stage_requests(raw_df)))
