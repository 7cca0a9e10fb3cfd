"""Tests for staging, dimensions, facts and the dashboard view against hand-computed values."""

import hashlib
from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException

from civicmart.functions.keys import surrogate_key
from civicmart.functions.parsing import read_number, read_time
from civicmart.operators.calendar import date_spine
from civicmart.plans import dashboard, dimensions, facts
from civicmart.plans.staging import ATTRIBUTES, stage_requests, standardize
from civicmart.reports import kpis
from civicmart.sources.inputs import read_raw
from tests.rows import (
    LOAD_2,
    THREE_LOAD_REQUESTS,
    assert_same_frame,
    parse_utc,
    create_df,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def staged(spark):
    return stage_requests(create_raw_df(spark, THREE_LOAD_REQUESTS))


def test_timestamp_parsing_accepts_only_iso_formats(spark):
    expected = {
        "2026-03-12": parse_utc("2026-03-12T00:00"),
        " 2026-03-12 10:59:00 ": parse_utc("2026-03-12T10:59"),
        "2026-03-12T10:59:00.1234567Z": parse_utc("2026-03-12T10:59:00.123456"),
        "2026-03-12T22:00:00-03:00": parse_utc("2026-03-13T01:00"),
        "2026-03-12T10:00:00+0530": parse_utc("2026-03-12T04:30"),
        "2024-02-29": parse_utc("2024-02-29T00:00"),
    }
    invalid_values = [
        "",
        "2026",
        "2026-02-29",
        "2026-3-1",
        "2026-03-12T10:59",
        "2026-03-12T24:00:00",
    ]
    expected |= dict.fromkeys(
        [*invalid_values, "2026-03-12\n", "\t2026-03-12", "today", None]
    )
    df = create_df(spark, "text string", zip(expected))
    assert dict(to_sorted_tuples(df.select("text", read_time("text")))) == expected


def test_number_parsing_accepts_only_finite_decimals(spark):
    expected = {" -35.5 ": -35.5, "+.5": 0.5, "7.": 7.0, "381.2": 381.2, "1e2": 100.0}
    expected |= dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "1.5d", "0x1p3", "38,1", ".", None]
    )
    df = create_df(spark, "text string", zip(expected))
    assert dict(to_sorted_tuples(df.select("text", read_number("text")))) == expected


def test_surrogate_key_hashes_concatenated_values_with_null_placeholder(spark):
    df = create_df(spark, "a string, b string, c long", [("é", None, 7)])
    expected = hashlib.md5("é-_dbt_utils_surrogate_key_null_-7".encode()).hexdigest()
    assert to_sorted_tuples(df.select(surrogate_key("a", "b", "c"))) == [(expected,)]


def test_deduplication_keeps_latest_record_including_nulls(staged):
    reloaded_df = staged.filter("unique_key IN ('1', '5')")
    assert to_sorted_tuples(reloaded_df, "unique_key", "status", "closed_at") == [
        ("1", "Closed", parse_utc("2026-03-13T11:01")),
        ("5", "Open", None),
    ]


def test_deduplication_breaks_ties_on_columns_dropped_by_staging(spark):
    tied_rows = [
        make_raw_request(1, resolution_description="b", borough="A"),
        make_raw_request(1, resolution_description="a", borough="Z"),
        make_raw_request(1, resolution_description=None, borough="ZZ"),
    ]
    for rows in (tied_rows, tied_rows[::-1]):
        assert to_sorted_tuples(
            stage_requests(create_raw_df(spark, rows), ["borough"]), "borough"
        ) == [("A",)]


@pytest.mark.parametrize("attribute", ["agency", "status", "due_at"])
def test_column_pruned_staging_matches_projection_of_full_staging(
    spark, awkward_dir, attribute
):
    raw_df = read_raw(spark, awkward_dir)
    pruned_df = stage_requests(raw_df, [attribute])
    assert_same_frame(
        pruned_df, stage_requests(raw_df, ATTRIBUTES).select(*pruned_df.columns)
    )


def test_staging_ignores_row_order_and_duplicate_loads(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir)
    assert_same_frame(
        stage_requests(raw_df.union(raw_df).repartition(5)), stage_requests(raw_df)
    )


def test_strict_staging_validates_only_latest_record(spark):
    invalid_superseded_df = create_raw_df(
        spark, [make_raw_request(1, latitude="abc"), make_raw_request(1, LOAD_2)]
    )
    assert to_sorted_tuples(
        stage_requests(invalid_superseded_df, strict=True), "latitude"
    ) == [(40.1,)]

    invalid_latest_df = create_raw_df(
        spark, [make_raw_request(1), make_raw_request(1, LOAD_2, latitude="abc")]
    )
    assert to_sorted_tuples(stage_requests(invalid_latest_df), "latitude") == [(None,)]
    with pytest.raises(
        PySparkException, match="Unreadable latitude 'abc' in request 1"
    ):
        stage_requests(invalid_latest_df, strict=True).count()


def test_standardize_is_unicode_aware_and_idempotent(spark):
    raw_df = create_raw_df(
        spark, [make_raw_request(" a", city=" straße  é ", borough="  ", status=None)]
    )
    standardized_df = standardize(stage_requests(raw_df))
    assert to_sorted_tuples(
        standardized_df, "unique_key", "city", "borough", "status"
    ) == [(" a", "STRASSE  É", "", None)]
    assert standardized_df.schema == stage_requests(raw_df).schema
    assert_same_frame(standardize(standardized_df), standardized_df)


def test_dimensions_keep_members_with_nulls(staged):
    agencies = to_sorted_tuples(dimensions.dim_agency(staged))
    assert (hashlib.md5(b"CPW").hexdigest(), "CPW", "CPW Dept") in agencies
    complaint_types_df = dimensions.dim_complaint_type(staged)
    assert ("Heat", None) in to_sorted_tuples(
        complaint_types_df, "complaint_type", "descriptor"
    )
    assert to_sorted_tuples(
        dimensions.dim_location(staged), "borough", "incident_zip", "latitude"
    ) == [
        ("ASHVENNE", "20000", None),
        ("ASHVENNE", None, 40.8),
        ("BRELLOW", "20040", 40.2),
        ("CORVANE", "20080", 40.7),
    ]


def test_date_dimension_excludes_end_date(spark):
    days = to_sorted_tuples(dimensions.dim_date(spark))
    assert (len(days), sum(day[-1] for day in days)) == (7305, 2088)
    assert days[0] == (
        20100101,
        date(2010, 1, 1),
        2010,
        1,
        1,
        "January",
        "Friday",
        False,
    )
    assert days[-1] == (
        20291231,
        date(2029, 12, 31),
        2029,
        4,
        12,
        "December",
        "Monday",
        False,
    )
    with pytest.raises(ValueError, match="after the start"):
        date_spine(spark, date(2026, 1, 1), date(2026, 1, 1))


def test_fact_drops_unmatched_requests_and_truncates_hours(staged):
    fact_df = facts.fct_service_requests(staged, dimensions.dim_agency(staged))
    assert to_sorted_tuples(
        fact_df, "unique_key", "date_key", "resolution_time_hours", "is_resolved"
    ) == [
        ("1", 20260312, 24, True),
        ("2", 20260312, -1, True),
        ("5", 20260313, None, False),
        ("6", 20260314, 0, True),
    ]


def test_conflicting_agency_names_fan_out_fact_rows_but_not_dashboard_rows(spark):
    raw_df = create_raw_df(
        spark, [make_raw_request(1), make_raw_request(2, agency_name="Police")]
    )
    assert to_sorted_tuples(facts.fact_from_raw(raw_df), "unique_key") == [
        ("1",),
        ("1",),
        ("2",),
        ("2",),
    ]
    assert to_sorted_tuples(
        dashboard.dashboard_view_from_raw(raw_df), "unique_key", "agency_name"
    ) == [
        ("1", "Police"),
        ("2", "Police"),
    ]


def test_inline_key_hashing_matches_dimension_lookups(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir)
    staged_df = stage_requests(raw_df)
    lookup_fact_df = facts.fact_by_lookup(
        staged_df, dimensions.all_dimensions(staged_df)
    )
    assert_same_frame(facts.fact_from_raw(raw_df), lookup_fact_df)


def test_null_safe_lookups_keep_requests_with_null_attributes(staged):
    fact_df = facts.fact_by_lookup(
        staged, dimensions.all_dimensions(staged), null_safe=True
    )
    assert [key for (key,) in to_sorted_tuples(fact_df, "unique_key")] == list(
        "1234567"
    )
    assert to_sorted_tuples(fact_df.filter("date_key IS NULL"), "unique_key") == [
        ("7",)
    ]


def test_joining_valid_star_schema_matches_dashboard_view(staged):
    marts = dimensions.all_dimensions(staged)
    marts["fct_service_requests"] = facts.fct_service_requests(
        staged, marts["dim_agency"]
    )
    view_df = dashboard.dashboard_view(
        staged, marts["dim_agency"], marts["dim_location"]
    )
    assert_same_frame(dashboard.join_star(marts), view_df)


def test_dashboard_kpis_match_expected_values(staged):
    requests_df = dashboard.select_complete_requests(staged)
    assert to_sorted_tuples(kpis.scorecards(requests_df)) == [
        (4, pytest.approx(23 / 3), 2)
    ]
    assert to_sorted_tuples(kpis.resolution_by_borough(requests_df)) == [
        ("BRELLOW", 2, 2, 11.5),
        ("CORVANE", 2, 1, 0.0),
    ]
    assert to_sorted_tuples(kpis.open_vs_resolved(requests_df)) == [
        (False, 1, 0.25),
        (True, 3, 0.75),
    ]
    assert to_sorted_tuples(kpis.top_complaint_types(requests_df, size=1)) == [
        (1, "Noise", 2, 0.5)
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, "", "a", "a", "A "]], ids=["empty", "odd"]
)
def test_all_dimensions_matches_individually_built_dimensions(spark, texts):
    rows = [
        make_raw_request(
            key,
            agency=agency,
            agency_name=name,
            complaint_type=name,
            descriptor=descriptor,
        )
        for key, (agency, name, descriptor) in enumerate(product(texts, repeat=3))
    ]
    staged_df = stage_requests(create_raw_df(spark, rows * 2))
    dimension_dfs = dimensions.all_dimensions(staged_df)
    assert to_sorted_tuples(dimension_dfs["dim_agency"]) == to_sorted_tuples(
        dimensions.dim_agency(staged_df)
    )
    assert to_sorted_tuples(dimension_dfs["dim_complaint_type"]) == to_sorted_tuples(
        dimensions.dim_complaint_type(staged_df)
    )
