"""Test the history, volume, backlog and location reports against hand-calculated results."""

from datetime import date

import pytest

from civicmart.functions.times import DAY, HOUR
from civicmart.geo import aliases, maps
from civicmart.history import flows, point_in_time
from civicmart.plans.dashboard import select_complete_requests
from civicmart.plans.dimensions import categorize
from civicmart.plans.staging import stage_requests
from civicmart.reports import backlog, kpis, volume
from civicmart.schemas import COMPLAINT_CATEGORIES
from tests.comparison import assert_same_rows
from tests.rows import (
    LOAD_1,
    parse_utc,
    create_df,
    create_history_df,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)


def march_date(day: int) -> date:
    return date(2026, 3, day)


def create_staged_df(spark, *overrides: dict):
    return stage_requests(
        create_raw_df(
            spark,
            [make_raw_request(key, **fields) for key, fields in enumerate(overrides)],
        )
    )


def create_complete_requests_df(spark, *overrides: dict):
    return select_complete_requests(create_staged_df(spark, *overrides))


def on(created: object, **fields: str | None) -> dict:
    return {"created_date": str(created), **fields}


@pytest.fixture(scope="module")
def history(spark):
    """Return a history where request 0 has a duplicate row, an overlap and a gap. Hour 18 is midnight."""
    first_versions = [
        (0, 5, "Open"),
        (0, 5, "Open"),
        (2, 18, " closed"),
        (20, None, "Open"),
    ]
    second_versions = [(0, 6, "Open"), (6, None, None)]
    return create_history_df(
        spark,
        [("0", *row) for row in first_versions]
        + [("x", *row) for row in second_versions],
    )


def test_status_transitions_durations_and_reopened_requests(spark, history):
    assert to_sorted_tuples(flows.status_transitions(history)) == [
        (" closed", "Open", 1, 1, 1.0, 18.0),
        ("Open", " closed", 1, 1, 0.5, 2.0),
        ("Open", None, 1, 1, 0.5, 6.0),
    ]
    assert to_sorted_tuples(
        flows.time_in_status(history, create_staged_df(spark, {}), LOAD_1 + 19 * HOUR)
    ) == [
        ("CPW", " closed", 1, 1, 16.0, 16.0, 16.0),
        ("CPW", "Open", 2, 1, 2.0, 2.0, 2.0),
        (None, "Open", 1, 1, 6.0, 6.0, 6.0),
        (None, None, 1, 1, 13.0, 13.0, 13.0),
    ]
    assert to_sorted_tuples(flows.reopened_requests(history)) == [
        ("0", 1, LOAD_1 + 20 * HOUR, False, "Open >  closed > Open")
    ]


def test_validity_interval_includes_start_and_excludes_end(history):
    def get_statuses_at(hour: float):
        return to_sorted_tuples(
            point_in_time.status_as_of(history, LOAD_1 + hour * HOUR).drop("valid_from")
        )

    assert get_statuses_at(3.5) == [("0", " closed", 1, True), ("x", "Open", 3, True)]
    assert get_statuses_at(6)[1] == ("x", None, 0, False)
    assert to_sorted_tuples(
        point_in_time.daily_status_counts(history, march_date(12), march_date(14))
    ) == [
        (march_date(13), None, 1),
        (march_date(14), "Open", 1),
        (march_date(14), None, 1),
    ]


def test_volume_trend_fills_missing_dates_with_zero(spark):
    trend_df = volume.volume_trend(
        create_complete_requests_df(
            spark, on(march_date(1)), on(march_date(1)), on(march_date(8))
        )
    )
    daily_rows = to_sorted_tuples(
        trend_df, "full_date", "requests", "avg_7d", "week_change", "running_total"
    )
    assert len(daily_rows) == 8
    assert daily_rows[:2] == [
        (march_date(1), 2, 2.0, None, 2),
        (march_date(2), 0, 1.0, None, 2),
    ]
    assert daily_rows[-1] == (march_date(8), 1, 1 / 7, -1, 3)


def test_volume_spike_requires_four_weeks_of_history_and_score_of_three(spark):
    overrides = (
        [on(march_date(1))] * 12 + [on(march_date(29))] * 9 + [on(march_date(30))] * 2
    )
    spikes_df = volume.volume_spikes(create_complete_requests_df(spark, *overrides))
    assert to_sorted_tuples(spikes_df) == [
        ("BRELLOW", "Noise", march_date(29), 9, 3.0, 3.0)
    ]


def test_weekday_hour_profile_uses_utc(spark):
    timestamps = ["2026-03-02", "2026-03-09T00:59:59", "2026-03-08T23:00:00-01:00"]
    timestamps.append("2026-03-09T01:00:00")
    assert to_sorted_tuples(
        volume.weekday_hour_profile(
            create_complete_requests_df(spark, *map(on, timestamps))
        )
    ) == [
        ("CPW", "Monday", 0, 3, 0.75, 2),
        ("CPW", "Monday", 1, 1, 0.25, 1),
    ]


def test_category_mapping_and_monthly_shares(spark):
    mapping_rows = [
        ("Noise", "Sound"),
        ("Noise", "Nuisance"),
        ("Heat", None),
        (None, "Nothing"),
    ]
    mapping_df = create_df(spark, COMPLAINT_CATEGORIES, mapping_rows)
    types_df = create_df(
        spark, "complaint_type string", zip(["Noise", "noise", "Heat", None])
    )
    assert to_sorted_tuples(categorize(types_df, mapping_df)) == [
        ("Heat", "Other", False),
        ("Noise", "Nuisance", True),
        ("noise", "Other", False),
        (None, "Other", False),
    ]
    overrides = [on("2025-12-31"), on("2026-01-01"), on(march_date(1))]
    overrides.append(on("2026-01-31", complaint_type="Heat"))
    shares_df = volume.category_monthly_share(
        create_complete_requests_df(spark, *overrides), mapping_df
    )
    assert to_sorted_tuples(
        shares_df, "month_start", "category", "share", "share_change"
    ) == [
        (date(2025, 12, 1), "Nuisance", 1.0, None),
        (date(2026, 1, 1), "Nuisance", 0.5, -0.5),
        (date(2026, 1, 1), "Other", 0.5, 0.5),
        (march_date(1), "Nuisance", 1.0, None),
    ]


def test_backlog_excludes_requests_closed_before_creation(spark):
    requests_df = create_complete_requests_df(
        spark,
        on(march_date(1), closed_date="2026-03-03"),
        on(march_date(2), closed_date="2026-03-01"),
        on(march_date(4), closed_date="2026-03-09"),
    )
    assert to_sorted_tuples(backlog.daily_backlog(requests_df).drop("agency")) == [
        (march_date(1), 1, 0, 1, 0.0),
        (march_date(2), 0, 0, 1, 1.0),
        (march_date(3), 0, 1, 0, None),
        (march_date(4), 1, 0, 1, 0.0),
    ]


def test_age_buckets_count_whole_days(spark):
    now = parse_utc("2026-03-10")
    requests_df = create_staged_df(
        spark,
        on("2026-03-08T00:00:01", due_date="2026-03-10"),
        on(march_date(8), due_date="2026-03-09"),
        on(march_date(8), status="Closed"),
        on(march_date(1), closed_date="2026-03-02"),
        on(march_date(11)),
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(backlog.open_request_aging(requests_df, now))
    ] == [
        ("0-1", 1, 0, "0", parse_utc("2026-03-08T00:00:01")),
        ("2-7", 2, 1, "1", now - 2 * DAY),
    ]


def test_top_types_by_agency_and_kpi_cube(spark):
    closed_fields = {"closed_date": "2026-03-12T14:00:00"}
    type_overrides = [{"complaint_type": name} for name in ("a", "B", "C")]
    requests_df = create_complete_requests_df(
        spark, closed_fields, {"borough": "CORVANE"}, *type_overrides
    )
    assert to_sorted_tuples(kpis.top_types_by_agency(requests_df)) == [
        ("CPW", 1, "Noise", 2, 0.4),
        ("CPW", 2, "B", 1, 0.2),
        ("CPW", 3, "C", 1, 0.2),
    ]
    cube = {row[:4]: row[4:] for row in to_sorted_tuples(kpis.kpi_cube(requests_df))}
    assert len(cube) == 2 * 2 * (1 + 2 + 4 + 5)
    assert cube[None, None, None, None] == (5, 1, 3.0, 2)
    assert cube[march_date(1), "CORVANE", None, "Noise"] == (1, 0, None, 1)


def make_location_fields(
    address: str, latitude: float | None, longitude: float | None, **fields: str
) -> dict:
    coordinates = {"latitude": str(latitude), "longitude": str(longitude)}
    return {"incident_address": address, **coordinates, **fields}


def test_geo_density_uses_northernmost_point_per_address(spark):
    heat_fields = {"complaint_type": "Heat", "closed_date": "2026-03-13"}
    requests_df = create_staged_df(
        spark,
        make_location_fields("A", 1.25, -0.05),
        make_location_fields("A", 0.5, 7, **heat_fields),
        make_location_fields("B", 0, 0),
    )
    assert to_sorted_tuples(maps.geo_density(requests_df, [10])) == [
        (10, 12, -1, 2, 1, "Heat")
    ]


def test_hotspot_cells_connect_diagonally_but_not_through_sparse_cells(spark):
    points = [(1.5, 2.5), (2.5, 1.5), (4.5, 1.5)] * 2 + [(3.5, 1.5)]
    regions_df = maps.hotspot_regions(
        create_staged_df(
            spark, *(make_location_fields("A", *point) for point in points)
        ),
        1,
    )
    assert to_sorted_tuples(regions_df) == [
        (1, 2, 2, 1, 2, 2, 4),
        (2, 1, 2, 1, 2, 2, 4),
        (4, 1, 2, 4, 1, 1, 2),
    ]


def test_address_variants_and_shared_coordinates_resolve_transitively_to_one_site(
    spark,
):
    locations = [
        make_location_fields("a st ", 0, 0),
        make_location_fields("A ST", 1, 2),
        make_location_fields("B", 1.0, 2),
        make_location_fields("B", 5, 5),
    ]
    sites_df = aliases.location_aliases(
        create_staged_df(
            spark,
            *locations,
            make_location_fields("C", 0, 0),
            make_location_fields(None, 5, 5)
        )
    )
    assert_same_rows(
        to_sorted_tuples(
            sites_df, "incident_address", "site_locations", "site_requests"
        ),
        [("a st ", 3, 4), ("A ST", 3, 4), ("B", 3, 4), ("C", 1, 1)],
    )
