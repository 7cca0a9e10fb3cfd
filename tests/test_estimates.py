"""Tests that approximate reports match exact results within their stated error bounds."""

import numpy as np
import pytest

from civicmart.reports import queries
from civicmart.sql_definitions import build_sql
from tests.comparison import assert_same_table, run_sql


@pytest.fixture(params=["city_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_locations_are_within_five_percent(spark, data_dir):
    exact = {
        (row["month_start"], row["borough"]): row
        for row in run_sql(build_sql("kpi_cube"), data_dir).to_pylist()
        if row["agency"] is None and row["complaint_type"] is None
    }
    for row in queries.approx_distinct_locations(spark, data_dir).collect():
        expected = exact.pop((row.month_start, row.borough))
        assert row.requests == expected["requests"]
        assert row.approx_locations == pytest.approx(expected["locations"], rel=0.05)
    assert not exact


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    durations_sql = f"""
        SELECT borough, list_sort(list((epoch_us(closed_at) - epoch_us(created_at)) // 1000000)) s
        FROM ({build_sql("shown_requests")}) WHERE closed_at >= created_at
        GROUP BY ROLLUP (borough) HAVING count(*) > 0"""
    exact = {
        row["borough"]: np.array(row["s"])
        for row in run_sql(durations_sql, data_dir).to_pylist()
    }
    result = queries.approx_resolution_percentiles(spark, data_dir)
    for borough, row_count, *estimates in result.collect():
        values = exact.pop(borough)
        assert row_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * row_count).min() <= 0.002 * row_count + 1
    assert not exact


def test_frequent_locations_are_complete_and_counted_exactly(spark, data_dir):
    exact_sql = """
        SELECT borough, incident_zip, incident_address, count(*) AS approx_rows,
            (sum(count(*)) OVER ())::BIGINT AS total_rows
        FROM raw_requests WHERE borough || incident_zip || incident_address IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY 500 * approx_rows >= total_rows"""
    result = queries.frequent_locations(spark, data_dir)
    assert_same_table(result.toArrow(), run_sql(exact_sql, data_dir))
