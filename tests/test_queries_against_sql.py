"""Check that every named query with a SQL definition returns exactly the same result as that SQL.

The tables are tiny and Spark scheduling dominates the runtime, so all selected cases are
submitted concurrently and each test checks only its own result.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from civicmart.catalog import QUERIES
from civicmart.sources.portal import LoadError
from civicmart.sql_definitions import has_sql, build_sql
from tests.comparison import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# The queries whose plan changes when a key is hot or a table is too large to broadcast.
SIZE_ADAPTIVE_QUERIES = [
    "chronic_locations",
    "dashboard_view",
    "dim_location_upsert",
    "duplicate_key_check",
    "fct_by_lookup",
    "fct_service_requests",
    "field_change_log",
    "history_integrity_check",
    "hotspot_regions",
    "load_run_audit",
    "location_aliases",
    "missing_zip_fill",
    "nearby_duplicate_requests",
    "page_fetch_audit",
    "raw_compaction",
    "recurring_requests",
    "reopened_requests",
    "staging_cast_errors",
    "status_history_repair",
    "status_history_replay",
    "status_snapshot",
    "status_transitions",
    "stream_location_bursts",
    "stream_overdue_alerts",
    "stream_status_history",
    "time_in_status",
]
INGESTION_QUERIES = [
    name for name in QUERIES_WITH_SQL if name.startswith(("backfill_", "daily_run"))
]

CASES = [
    *(("spark", "city_dir", name) for name in QUERIES_WITH_SQL),
    *(("spark", "awkward_dir", name) for name in QUERIES_WITH_SQL),
    *(("large_spark", "awkward_dir", name) for name in SIZE_ADAPTIVE_QUERIES),
    *(
        ("spark", "empty_dir", name)
        for name in QUERIES_WITH_SQL
        if name not in INGESTION_QUERIES
    ),
]


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple, Future]]:
    def run_query_and_sql(spark, data_dir, name):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            build_sql(name), data_dir
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {
            case: pool.submit(
                run_query_and_sql, *map(request.getfixturevalue, case[:2]), case[2]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_its_sql(results, case):
    assert_same_table(*results[case].result())


@pytest.mark.parametrize("name", INGESTION_QUERIES)
def test_ingestion_fails_on_empty_source(spark, empty_dir, name):
    with pytest.raises(LoadError, match="no records"):
        QUERIES[name](spark, empty_dir)
