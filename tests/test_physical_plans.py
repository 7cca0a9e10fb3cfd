"""Test physical plan properties that only matter on large tables."""

import re
from datetime import date

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.catalog import QUERIES
from civicmart.clocks import EARLIER_BUILD_TIME
from civicmart.functions.times import HOUR
from civicmart.geo.proximity import find_nearby_duplicates
from civicmart.history import HISTORY_TABLE
from civicmart.ingest import RAW_TABLE
from civicmart.operators import scd2
from civicmart.operators.changes import filter_by_changed_keys
from civicmart.operators.paging import repartition_on_page_boundaries
from civicmart.operators.sequences import PartitionedSequences
from civicmart.operators.skew import BROADCAST_THRESHOLD_BYTES, lookup_join, salted_join
from civicmart.operators.spatial import find_previous_nearby_event
from civicmart.plans import FACT
from civicmart.plans.dimensions import all_dimensions, dim_location
from civicmart.plans.staging import filter_by_load_time, stage_requests
from civicmart.sources.inputs import read_input, read_raw
from civicmart.sources.layouts import (
    creation_month_filter,
    load_date_filter,
    open_versions_filter,
)
from civicmart.sources.portal import CreationWindow, TablePortal
from civicmart.sources.warehouse import Warehouse
from civicmart.streaming.lifecycle import OverdueAlerts, StatusHistory
from tests.rows import (
    LOAD_1,
    LOAD_2,
    create_df,
    create_history_df,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_shuffle_bytes(plan: str) -> float:
    """Return the total uncompressed shuffle size from the plan of a collected DataFrame."""
    sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plan)
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts each row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_):
        read_counter.add(1)
        return True

    return df.where(count_read(df.columns[0])), read_counter


def test_staging_drops_superseded_rows_before_single_shuffle(spark, city_dir, plan_of):
    plan = plan_of(stage_requests(read_raw(spark, city_dir)))
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "row_number(), 1, Partial" in plan


def test_narrow_staging_prunes_resolution_description(spark, city_dir, plan_of):
    assert "resolution_description" not in plan_of(
        QUERIES["due_date_compliance"](spark, city_dir)
    )


def test_filters_do_not_reparse_timestamps(spark, city_dir, plan_of):
    assert (
        plan_of(QUERIES["daily_volume"](spark, city_dir)).count("RLIKE(created_date")
        == 1
    )


def test_load_and_creation_time_filters_are_pushed_down(spark, city_dir, plan_of):
    incremental_df = filter_by_load_time(
        read_raw(spark, city_dir), start=EARLIER_BUILD_TIME
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_loaded_at", plan_of(incremental_df)
    )
    portal = TablePortal(read_input(spark, city_dir, "portal_requests"))
    pages_df = portal.pages(CreationWindow(date(2026, 3, 12)), 3000)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_date", plan_of(pages_df)
    )
    assert count_plan_nodes(plan_of(pages_df), "Exchange") <= 1


def test_partition_boundaries_are_computed_in_one_pass(spark):
    source_df, read_counter = with_read_counter(spark.range(200))
    partitioned_df = repartition_on_page_boundaries(source_df, ["id"], 3)
    assert read_counter.value == 200
    assert to_sorted_tuples(partitioned_df.groupBy(F.spark_partition_id()).count()) == [
        *enumerate([48] * 4 + [8])
    ]


def test_backfill_rerun_scans_and_shuffles_previous_log_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(QUERIES["backfill_rerun"](spark, awkward_dir))
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 1)


def test_agency_and_complaint_dimensions_share_one_staging_scan(spark):
    raw_df = create_raw_df(
        spark, [make_raw_request(key, descriptor=str(key % 3)) for key in range(20)]
    )
    staged_df, read_counter = with_read_counter(stage_requests(raw_df))
    dimensions = all_dimensions(staged_df)
    for name, expected_count in {"dim_agency": 1, "dim_complaint_type": 3}.items():
        assert len(dimensions[name].collect()) == expected_count
    assert read_counter.value == 20


def test_raw_and_fact_reads_use_partition_pruning(spark, warehouse, plan_of):
    raw_table = warehouse.table(RAW_TABLE)
    fact_table = warehouse.table(FACT)
    for rows in (
        [make_raw_request(1, LOAD_1), make_raw_request(2, LOAD_2)],
        [],
        [make_raw_request(3, LOAD_2)],
    ):
        raw_table.append(create_raw_df(spark, rows))
    recent_df = raw_table.read(load_date_filter(LOAD_2, None))
    assert re.search(
        r"PartitionFilters: .*_load_date#\d+ >= 2026-03-14", plan_of(recent_df)
    )
    assert to_sorted_tuples(recent_df, "unique_key") == [("2",), ("3",)]

    fact_table.replace(create_df(spark, "date_key long", [(20260228,), (20260301,)]))
    march_df = fact_table.read(
        creation_month_filter(date(2026, 3, 1), date(2026, 3, 31))
    )
    assert re.search(r"PartitionFilters: .*_month#\d+ >= 202603", plan_of(march_df))
    assert to_sorted_tuples(march_df) == [(20260301,)]


def test_snapshot_scans_open_versions_once(spark, warehouse, plan_of):
    history_table = warehouse.table(HISTORY_TABLE)
    history_table.replace(
        create_history_df(spark, [("1", 0, 1, "Open"), ("1", 1, None, "Closed")])
    )
    current_df = create_df(spark, "unique_key string, status string", [("1", "Open")])
    stored_df = history_table.read(open_versions_filter())
    plan = plan_of(
        scd2.update_open_versions(
            stored_df, current_df, ["unique_key"], ["status"], LOAD_2
        )
    )
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1)
    assert re.search(r"PartitionFilters: .*_is_open", plan)


def test_hot_key_detection_does_not_scan_current_rows(spark):
    unreadable_df = spark.range(1).selectExpr(
        "string(raise_error('read')) unique_key", "'' status"
    )
    stored_df = create_history_df(spark, [("1", 0, None, "Open")])
    versions_df = scd2.update_open_versions(
        stored_df, unreadable_df, ["unique_key"], ["status"], LOAD_2
    )
    assert versions_df.columns == [*stored_df.columns, scd2.CHANGED]


def test_changed_key_range_is_pushed_down(spark, city_dir, plan_of):
    changes_df = spark.range(5, 8).selectExpr("string(id) AS unique_key")
    plan = plan_of(
        filter_by_changed_keys(read_raw(spark, city_dir), changes_df, "unique_key")
    )
    assert "GreaterThanOrEqual(unique_key,5), LessThanOrEqual(unique_key,7)" in plan


def test_single_old_key_does_not_widen_recent_key_range(spark, city_dir, plan_of):
    changes_df = create_df(
        spark, "unique_key string", zip(["100001", "900001", "900002"])
    )
    plan = plan_of(
        filter_by_changed_keys(read_raw(spark, city_dir), changes_df, "unique_key")
    )
    assert "LessThanOrEqual(unique_key,100001)" in plan
    assert "GreaterThanOrEqual(unique_key,900001)" in plan


@pytest.mark.parametrize("limit, broadcasts", [(3 * 22, True), (3 * 22 - 1, False)])
def test_changed_keys_are_broadcast_only_within_threshold(
    spark, plan_of, limit, broadcasts
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_THRESHOLD_BYTES.name, limit)
    df = session.range(1_000_000).selectExpr("string(id) AS unique_key")
    changes_df = create_df(
        session, "unique_key string", zip(["100001", "900001", "900002"])
    )
    plan = plan_of(filter_by_changed_keys(df, changes_df, "unique_key"))
    assert count_plan_nodes(plan, "SortMergeJoin") == (0 if broadcasts else 1)


@pytest.mark.parametrize("job_type", [StatusHistory, OverdueAlerts])
def test_stream_shuffles_tie_breakers_only_for_conflicting_loads(
    spark, tmp_path, plan_of, job_type
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_THRESHOLD_BYTES.name, 1000)
    job = job_type(Warehouse(session, str(tmp_path)))
    long_text = "x" * 10_000
    keys = range(200)
    conflicting_row = make_raw_request(
        0, LOAD_1, status="Pending", due_date="2026-03-20"
    )
    for label, loaded_at in (("first", LOAD_1), ("second", LOAD_2)):
        rows = [
            conflicting_row,
            *(make_raw_request(key, loaded_at, descriptor=long_text) for key in keys),
        ]
        _, loads = job.remember(
            create_raw_df(session, rows).select(*job.columns), label
        )
    deduplicated_df = loads.rows
    assert len(deduplicated_df.collect()) == 2 * len(keys)
    assert (
        0
        < get_shuffle_bytes(plan_of(deduplicated_df))
        < len(keys) * len(long_text) / 10
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_view",
        "daily_status_counts",
        "geo_density",
        "json_field_drift",
        "load_run_audit",
        "lookback_coverage",
        "nearby_duplicate_requests",
        "recurring_requests",
        "top_complaint_types",
        "volume_trend",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)


def test_nearby_events_are_shuffled_before_exploding_to_grid_cells(spark, plan_of):
    # Synthetic events: one per minute, on a grid with roughly 300-metre spacing.
    events_df = spark.range(2500).selectExpr(
        "timestamp_seconds(id * 60) AS time",
        "id",
        "38 + id % 50 * 0.003D AS latitude",
        "id DIV 50 * 0.004D AS longitude",
    )
    matches_df = find_previous_nearby_event(
        events_df, [], ["time", "id"], 100, 6 * HOUR
    )
    assert matches_df.collect() == []
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(matches_df)
    )
    assert 2500 <= sum(map(float, shuffle_row_counts)) < 2 * 2500


def test_requests_are_joined_to_locations_once(spark):
    staged_df = stage_requests(
        create_raw_df(
            spark, [make_raw_request(key, longitude="-35") for key in range(5)]
        )
    )
    requests_df, read_counter = with_read_counter(staged_df)
    assert (
        len(find_nearby_duplicates(requests_df, dim_location(staged_df)).collect()) == 4
    )
    assert read_counter.value == 5


def test_lookup_table_is_broadcast_only_within_threshold(spark, large_spark, plan_of):
    def count_shuffle_joins(session):
        return count_plan_nodes(
            plan_of(lookup_join(session.range(9), session.range(5), ["id"])),
            "SortMergeJoin",
        )

    assert (count_shuffle_joins(spark), count_shuffle_joins(large_spark)) == (0, 1)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on one key, with AQE and auto-broadcast off to expose skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session.range(400_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")


def get_largest_partition_share(df: DataFrame, column: str) -> float:
    sizes = dict(
        df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ).values()
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.sparkSession.range(400_000).toDF("key")
    assert get_largest_partition_share(skewed.join(lookup_df, "key"), "id") > 0.5
    assert (
        get_largest_partition_share(salted_join(skewed, lookup_df, ["key"]), "id")
        < 0.15
    )


def test_sequences_spread_hot_key_across_partitions(skewed):
    lagged_df = (
        PartitionedSequences.of(skewed, ["key"], ["id"])
        .with_previous("previous", F.col("id"))
        .rows
    )
    assert get_largest_partition_share(lagged_df, "previous") < 0.1
