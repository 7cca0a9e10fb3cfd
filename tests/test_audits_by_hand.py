"""Tests for page, load, raw log and star schema audits, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from civicmart.functions.times import DAY, HOUR, SECOND
from civicmart.ingest import audits, raw_log, reconciliation
from civicmart.plans.dashboard import select_complete_requests
from civicmart.plans.dimensions import all_dimensions
from civicmart.plans.facts import fct_all_requests
from civicmart.plans.staging import stage_requests
from civicmart.quality import monitors, raw_checks, star_checks
from civicmart.schemas import API_PAGES, LOAD_RUNS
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


def test_schema_drift_infers_types_from_top_level_json_tokens(spark):
    # The pages are synthetic test data.
    bodies = [
        (
            LOAD_1,
            '[{"unique_key": "1", "x": {"a": 1, "a": 2}}, {"x": 1e999}, {"x": "{}"}]',
        ),
        (LOAD_2, '[{"x": -0.5, "\\u0079": null}, {"x": 2, "y": [""], "": false}, {}]'),
        (LOAD_3, '[{"x": "cut off"}'),
    ]
    pages = create_df(
        spark, API_PAGES, [(n, 1, 0, 9, 1, 200, *page) for n, page in enumerate(bodies)]
    )
    assert to_sorted_tuples(audits.detect_schema_drift(pages.union(pages))) == [
        ("", "boolean", 1, 1, LOAD_2, LOAD_2, False),
        ("unique_key", "string", 1, 1, LOAD_1, LOAD_1, True),
        ("x", "number", 3, 2, LOAD_1, LOAD_2, False),
        ("x", "object", 1, 1, LOAD_1, LOAD_1, False),
        ("x", "string", 1, 1, LOAD_1, LOAD_1, False),
        ("y", "array", 1, 1, LOAD_2, LOAD_2, False),
        ("y", "null", 1, 1, LOAD_2, LOAD_2, False),
    ]


def test_rows_are_attributed_to_most_recently_started_run(spark):
    run_times = [(1, LOAD_1, LOAD_1), (2, LOAD_2, None), (3, LOAD_2, LOAD_2)]
    since = date(2026, 3, 1)
    runs = create_df(
        spark,
        LOAD_RUNS,
        [(run_id, "daily", since, *times) for run_id, *times in run_times],
    )
    rows = [
        make_raw_request(1, LOAD_1 - HOUR),
        make_raw_request(1),
        make_raw_request(2),
        make_raw_request(2),
    ]
    rows += [make_raw_request(2, LOAD_2), make_raw_request(3, LOAD_3)]
    assert to_sorted_tuples(audits.audit_runs(create_raw_df(spark, rows), runs)) == [
        (1, "daily", True, 3, 1, 2, 1),
        (2, "daily", False, 0, 0, 0, 0),
        (3, "daily", True, 2, 2, 2, 1),
    ]


def test_compaction_merges_unchanged_reloads_and_keeps_reverted_changes(spark):
    last_load = LOAD_3 + DAY
    rows = [
        make_raw_request(1),
        make_raw_request(1, LOAD_2),
        make_raw_request(1, LOAD_2, status="Closed"),
    ]
    raw_df = create_raw_df(
        spark,
        [
            *rows,
            make_raw_request(1, LOAD_3, status=None),
            make_raw_request(1, last_load),
        ],
    )
    assert to_sorted_tuples(
        raw_log.compact_raw_log(raw_df),
        "_loaded_at",
        "last_loaded_at",
        "status",
        "loads",
    ) == [
        (LOAD_1, LOAD_2, "Open", 2),
        (LOAD_3, LOAD_3, None, 1),
        (last_load, last_load, "Open", 1),
    ]
    assert to_sorted_tuples(raw_log.detect_field_changes(raw_df)) == [
        ("1", LOAD_3, LOAD_2, "status", "Open", None),
        ("1", last_load, LOAD_3, "status", None, "Open"),
    ]


def test_reload_summary_reports_counts_and_status_changes(spark):
    rows = [make_raw_request(1), make_raw_request(1), make_raw_request(2)]
    fetched = [
        make_raw_request(1, LOAD_2, status="Closed", closed_date="2026-03-13"),
        make_raw_request(3, LOAD_2),
    ]
    effects = raw_log.summarize_reload_effects(
        create_raw_df(spark, rows), create_raw_df(spark, rows + fetched)
    )
    assert to_sorted_tuples(effects) == [
        ("1", 3, 1, "Open", "Closed", parse_utc("2026-03-13"), LOAD_2),
        ("2", 1, 0, "Open", "Open", None, LOAD_1),
        ("3", 1, 1, None, "Open", None, LOAD_2),
    ]


@pytest.mark.parametrize("appended_only", [False, True])
def test_reload_summary_handles_ties_later_loads_duplicates_and_missing_keys(
    spark, appended_only
):
    rows = [
        make_raw_request("later", LOAD_3),
        make_raw_request("tie lost", LOAD_2, status=None),
        make_raw_request("tie won", LOAD_2, closed_date="N/A", descriptor="Siren"),
        *[make_raw_request("withdrawn", status="")] * 2,
        make_raw_request(None),
    ]
    keys = ["later", "new", "new", "tie lost", "tie won", None]
    fetched = [
        make_raw_request(key, LOAD_2, status="Pending", closed_date="N/A")
        for key in keys
    ]
    after_df = create_raw_df(spark, fetched if appended_only else rows + fetched)
    assert to_sorted_tuples(
        raw_log.summarize_reload_effects(
            create_raw_df(spark, rows), after_df, appended_only
        )
    ) == [
        ("later", 2, 1, "Open", "Open", None, LOAD_3),
        ("new", 2, 2, None, "Pending", None, LOAD_2),
        ("tie lost", 2, 1, None, "Pending", None, LOAD_2),
        ("tie won", 2, 1, "Open", "Open", None, LOAD_2),
        ("withdrawn", 2, 0, "", "", None, LOAD_1),
        (None, 2, 2, None, "Pending", None, LOAD_2),
    ]
    empty_df = create_raw_df(spark, [])
    assert raw_log.summarize_reload_effects(empty_df, empty_df, appended_only).isEmpty()


def test_reconciliation_compares_source_with_latest_records(spark):
    at_cutoff = {"created_date": "2026-03-01"}
    before_cutoff = {"created_date": "2026-02-28T23:59:59"}
    withdrawn_rows = [
        make_raw_request(4, **at_cutoff),
        make_raw_request(5, **before_cutoff),
    ]
    raw_df = create_raw_df(
        spark, [make_raw_request(1), make_raw_request(2, **at_cutoff), *withdrawn_rows]
    )
    source_df = create_raw_df(
        spark,
        [
            make_raw_request(1),
            make_raw_request(2, **at_cutoff, status=None, city=""),
            make_raw_request(3),
        ],
    )
    assert to_sorted_tuples(
        reconciliation.reconcile(source_df, raw_df, parse_utc("2026-03-01"))
    ) == [
        ("2", "stale", "city,status", "Open", None, LOAD_1),
        ("3", "missing", None, None, "Open", None),
        ("4", "withdrawn", None, "Open", None, LOAD_1),
    ]
    assert to_sorted_tuples(
        reconciliation.lookback_coverage(source_df, raw_df, LOAD_1, [0, 11, 12])
    ) == [
        (0, 0, 0, 0, 2, 0.0),
        (11, 2, 1, 0, 1, 0.5),
        (12, 3, 1, 1, 0, 1.0),
    ]


def test_raw_checks_include_superseded_and_duplicate_rows(spark):
    rows = [make_raw_request(1, latitude="NaN")] * 2 + [
        make_raw_request(1, LOAD_2, borough=None, latitude="381.2")
    ]
    rows += [
        make_raw_request(2),
        make_raw_request(2, city=""),
        make_raw_request(3, agency=None, created_date="2026-02-30"),
    ]
    raw_df = create_raw_df(spark, rows)
    assert to_sorted_tuples(raw_checks.find_duplicate_requests(raw_df)) == [
        ("1", 3, 2, 2, False),
        ("2", 2, 1, 2, True),
    ]
    assert to_sorted_tuples(raw_checks.find_missing_values(raw_df)) == [
        ("1", "borough", "BRELLOW"),
        ("3", "agency", None),
        ("3", "created_at", "2026-02-30"),
    ]
    assert to_sorted_tuples(raw_checks.find_cast_errors(raw_df)) == [
        ("1", "latitude", "NaN", 2, False),
        ("3", "created_date", "2026-02-30", 1, True),
    ]
    profile = to_sorted_tuples(
        raw_checks.profile_columns(raw_df).filter("column_name IN ('city', 'landmark')")
    )
    assert profile == [
        ("city", 5, 1, 1, 0, "", 1),
        ("landmark", 6, 0, 0, None, None, 0),
    ]


def test_star_schema_checks(spark):
    rows = [
        make_raw_request(
            1, complaint_type="a-b", descriptor="c", closed_date="2026-03-12T09:59:00"
        ),
        make_raw_request(
            2, complaint_type="a", descriptor="b-c", closed_date="2026-03-12T09:59:01"
        ),
        make_raw_request(3, agency_name=None, incident_zip=None, descriptor=None),
        make_raw_request(4, agency="NEW", created_date="2030-01-01"),
    ]
    staged_df = stage_requests(create_raw_df(spark, rows))
    negative_resolutions = star_checks.find_negative_resolutions(
        select_complete_requests(staged_df)
    )
    assert to_sorted_tuples(
        negative_resolutions, "unique_key", "resolution_time_hours"
    ) == [("1", -1)]
    collisions = star_checks.find_key_collisions(staged_df).drop("key_value")
    assert to_sorted_tuples(collisions) == [
        ("dim_agency", 2, 3),
        ("dim_complaint_type", 2, 2),
    ]
    assert to_sorted_tuples(star_checks.fact_coverage(staged_df)) == [
        ("CPW", 3, 0, 1, 0, 0, 2, 4),
        ("NEW", 1, 0, 0, 1, 0, 0, 0),
    ]
    stale_dimensions = all_dimensions(staged_df.filter("agency = 'CPW'"))
    orphans = star_checks.find_orphan_keys(
        fct_all_requests(staged_df), stale_dimensions
    )
    assert to_sorted_tuples(orphans.drop("key_value")) == [
        ("agency_key", 1, "4"),
        ("complaint_type_key", 1, "4"),
    ]


def test_freshness_warns_after_one_day_and_errors_after_one_week(spark):
    ages = {
        "a": DAY,
        "b": DAY + SECOND,
        "c": 7 * DAY,
        None: 7 * DAY + SECOND,
        "e": -SECOND,
    }
    raw_df = create_raw_df(
        spark,
        [make_raw_request(1, LOAD_1 - age, agency=name) for name, age in ages.items()],
    )
    assert to_sorted_tuples(
        monitors.source_freshness(raw_df, LOAD_1).drop("newest_load")
    ) == [
        ("agency", "a", 86_400, "pass"),
        ("agency", "b", 86_401, "warn"),
        ("agency", "c", 604_800, "warn"),
        ("agency", "e", -1, "pass"),
        ("agency", None, 604_801, "error"),
        ("source", None, -1, "pass"),
    ]


def test_null_rate_must_more_than_double_to_trigger_alert(spark):
    daily_counts = [
        (LOAD_1, 5, 20),
        (LOAD_1 + 7 * DAY, 5, 10),
        (LOAD_1 + 15 * DAY, 0, 40),
    ]
    daily_counts += [(LOAD_1 + 16 * DAY, 4, 10), (LOAD_1 + 17 * DAY, 5, 10)]
    rows = [
        make_raw_request(n, day, agency=None if n < null_count else "")
        for day, null_count, row_count in daily_counts
        for n in range(row_count)
    ]
    metrics = monitors.null_share_alerts(create_raw_df(spark, rows))
    agency_metrics = to_sorted_tuples(metrics.filter(F.col("column_name") == "agency"))
    assert [row[-2:] for row in agency_metrics] == [
        (None, False),
        (0.25, False),
        (None, False),
        (0.0, False),
        (0.08, True),
    ]
