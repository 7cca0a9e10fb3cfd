"""Tests for ML model accuracy on held-out requests and handling of edge cases and missing input."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from civicmart.learning import categories, forecast, intake_models, queries, zones
from civicmart.plans.dashboard import dashboard_requests
from civicmart.plans.dimensions import deduplicate_category_mapping
from civicmart.plans.staging import stage_requests
from civicmart.schemas import COMPLAINT_CATEGORIES
from civicmart.sources.inputs import read_input, read_raw
from civicmart.sql_definitions import build_sql
from tests.comparison import run_sql
from tests.rows import (
    assert_same_frame,
    parse_utc,
    create_df,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(build_sql(name), data_dir).to_pandas()


def test_resolution_model_beats_median_baseline_on_holdout(spark, city_dir):
    requests_pdf = run_reference_sql("shown_requests", city_dir)
    cutoff = parse_utc("2026-02-15")
    train_pdf = requests_pdf.query("closed_at < @cutoff and resolution_time_hours >= 0")
    scored_pdf = queries.resolution_time_model(spark, city_dir).toPandas()
    assert sorted(scored_pdf.unique_key) == sorted(
        requests_pdf.query("created_at >= @cutoff").unique_key
    )
    assert (
        np.isfinite(scored_pdf.predicted_hours).all()
        and (scored_pdf.predicted_hours >= 0).all()
    )

    labeled_pdf = scored_pdf.query("actual_hours >= 0")

    def mean_absolute_log_error(hours):
        return np.abs(np.log1p(hours) - np.log1p(labeled_pdf.actual_hours)).mean()

    assert mean_absolute_log_error(
        labeled_pdf.predicted_hours
    ) <= 0.7 * mean_absolute_log_error(train_pdf.resolution_time_hours.median())


def test_overdue_risk_model_meets_minimum_auc_on_holdout(spark, tables_root):
    scored_pdf = queries.overdue_risk_model(
        spark, str(tables_root / "sf0.1")
    ).toPandas()
    assert scored_pdf.risk.between(0, 1).all() and scored_pdf.missed_due.isna().any()
    labeled_pdf = scored_pdf.dropna()
    is_overdue = labeled_pdf.missed_due.astype(bool)
    auc = (labeled_pdf.risk.rank()[is_overdue].mean() - (is_overdue.sum() + 1) / 2) / (
        ~is_overdue
    ).sum()
    assert auc >= 0.6


def test_forecast_uses_full_history(spark):
    start = date(2026, 3, 12)

    def forecast_first_day(*ages_in_days: int) -> float:
        rows = [("A", start - timedelta(age)) for age in ages_in_days]
        history_df = create_df(spark, "agency string, full_date date", rows)
        return to_sorted_tuples(
            forecast.forecast_volume(history_df, start, days=1), "forecast_requests"
        )[0][0]

    assert forecast_first_day(*range(1, 211)) == pytest.approx(1)
    assert forecast_first_day(*range(1, 211), *[210] * 20) > 1.05


def test_outcomes_after_cutoff_do_not_leak_into_models(spark, tmp_path):
    cutoff = parse_utc("2026-03-01")
    due_fields = {"due_date": "2026-02-03"}
    training_rows = [
        make_raw_request(
            1, created_date="2026-02-01", closed_date="2026-02-02", **due_fields
        ),
        make_raw_request(
            2,
            created_date="2026-02-01",
            closed_date="2026-02-09",
            agency="RBW",
            **due_fields
        ),
    ]

    def train_and_score(closed_date: str, subdir: str):
        future_fields = {"closed_date": closed_date, "due_date": "2026-03-20"}
        closed_after_cutoff = [
            make_raw_request(3, agency="UNSEEN", **future_fields),
            make_raw_request(4, created_date="2026-02-01", **future_fields),
        ]
        raw_df = create_raw_df(spark, training_rows + closed_after_cutoff)
        requests_df = dashboard_requests(raw_df)
        outcomes_df = intake_models.with_due_outcome(raw_df, parse_utc("2026-04-01"))
        resolution_model_path = str(tmp_path / subdir / "hours")
        overdue_model_path = str(tmp_path / subdir / "risk")
        intake_models.train_resolution_model(requests_df, cutoff, resolution_model_path)
        intake_models.train_overdue_model(outcomes_df, cutoff, overdue_model_path)
        return (
            intake_models.predict_resolution_hours(requests_df, resolution_model_path)
            .join(
                intake_models.predict_overdue_risk(outcomes_df, overdue_model_path),
                "unique_key",
            )
            .select("unique_key", "predicted_hours", "risk")
        )

    assert_same_frame(
        train_and_score("2026-03-13", "quick"), train_and_score("2026-03-30", "slow")
    )


def test_forecast_beats_trailing_mean_baseline(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    start = date(2026, 3, 12)
    history_pdf = run_reference_sql("dashboard_view", data_dir).query(
        "full_date < @start"
    )
    trailing_mean = (
        history_pdf[
            history_pdf.full_date >= start - timedelta(28)
        ].agency.value_counts()
        / 28
    )
    forecast_pdf = queries.volume_forecast(spark, data_dir).toPandas()
    assert len(forecast_pdf) == 14 * history_pdf.agency.nunique()

    def total_absolute_error(predicted):
        return (predicted - forecast_pdf.actual_requests).abs().sum()

    assert total_absolute_error(forecast_pdf.forecast_requests) < total_absolute_error(
        forecast_pdf.agency.map(trailing_mean).fillna(0)
    )


def test_future_data_does_not_leak_into_forecast(spark, awkward_dir):
    requests_df = dashboard_requests(read_raw(spark, awkward_dir))
    start = date(2026, 3, 12)
    without_future_df = forecast.forecast_volume(
        requests_df.where(F.col("full_date") < start), start
    )
    with_future_df = forecast.forecast_volume(requests_df, start)
    assert_same_frame(
        without_future_df.drop("actual_requests"),
        with_future_df.drop("actual_requests"),
    )


@pytest.mark.parametrize("folder", ["city_dir", "awkward_dir"])
def test_zones_are_compact_converged_and_assigned_by_nearest_centroid(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    geolocated_pdf = run_reference_sql("placed_requests", data_dir)
    clustered_pdf = (
        queries.service_zones(spark, data_dir)
        .toPandas()
        .merge(geolocated_pdf, how="outer")
    )
    assert len(clustered_pdf) == len(geolocated_pdf) and sorted(
        clustered_pdf.zone_id.unique()
    ) == list(range(12))

    points = clustered_pdf[["latitude", "longitude"]]
    assigned_centroids = clustered_pdf[
        ["centre_latitude", "centre_longitude"]
    ].to_numpy()

    def squared_distances(centroids):
        return ((points.to_numpy() - np.asarray(centroids)) ** 2).sum(axis=1)

    assert all(
        (squared_distances(assigned_centroids) <= squared_distances(centroid)).all()
        for centroid in np.unique(assigned_centroids, axis=0)
    )
    assert (
        squared_distances(assigned_centroids).sum()
        <= 0.15 * squared_distances(points.mean()).sum()
    )
    assert (
        squared_distances(points.groupby(clustered_pdf.zone_id).transform("mean")).sum()
        >= 0.99 * squared_distances(assigned_centroids).sum()
    )


def test_small_input_gets_one_zone_per_distinct_valid_point(spark):
    points = [
        ("1", "2"),
        ("1.0", "2"),
        ("3", "4"),
        ("0", "0"),
        ("91", "1"),
        ("1", None),
    ]
    rows = [
        make_raw_request(n, latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(points)
    ]
    assert to_sorted_tuples(
        zones.cluster_service_zones(stage_requests(create_raw_df(spark, rows)))
    ) == [
        ("0", 0, 1.0, 2.0),
        ("1", 0, 1.0, 2.0),
        ("2", 1, 3.0, 4.0),
    ]


def test_category_suggestions_meet_minimum_accuracy_on_holdout(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    mapping = to_sorted_tuples(
        deduplicate_category_mapping(
            read_input(spark, data_dir, "complaint_categories")
        )
    )
    holdout = dict(mapping[::3])
    train_df = create_df(
        spark, COMPLAINT_CATEGORIES, [row for row in mapping if row[0] not in holdout]
    )
    suggestions_df = categories.suggest_categories(
        stage_requests(read_raw(spark, data_dir)), train_df
    )
    is_correct = [
        category == holdout[complaint_type]
        for complaint_type, category in to_sorted_tuples(
            suggestions_df, "complaint_type", "suggested_category"
        )
        if complaint_type in holdout
    ]
    assert len(is_correct) >= 30 and np.mean(is_correct) >= 0.7


def test_spelling_variants_inherit_category_and_unmatched_types_get_null(spark):
    rows = [
        make_raw_request(1, complaint_type="Café Noise"),
        make_raw_request(2, complaint_type="CAFÉ noise "),
        make_raw_request(3, complaint_type="Bees", descriptor=None, agency=None),
        make_raw_request(4, complaint_type=None),
    ]
    mapping_df = create_df(spark, COMPLAINT_CATEGORIES, [("Café Noise", "Noise")])
    suggestions_df = categories.suggest_categories(
        stage_requests(create_raw_df(spark, rows)), mapping_df
    )
    assert to_sorted_tuples(suggestions_df) == [
        ("Bees", 1, None, None, None),
        ("CAFÉ noise ", 1, "Noise", 1.0, "spelling: Café Noise"),
    ]
