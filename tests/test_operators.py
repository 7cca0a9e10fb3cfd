"""Compare generic operators with brute-force results, using both small- and large-table plans."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from civicmart.operators import spatial
from civicmart.operators.changes import (
    apply_changes,
    compute_changes,
    count_unmatched_rows,
)
from civicmart.operators.components import connected_components
from civicmart.operators.intervals import AsOfTimeline
from civicmart.operators.paging import repartition_on_page_boundaries, with_position
from civicmart.operators.sequences import PartitionedSequences, keep_greatest
from civicmart.operators.skew import find_hot_keys, lookup_join
from tests.comparison import assert_same_rows
from tests.rows import parse_utc, create_df, to_sorted_tuples

START = parse_utc("2026-01-01T00:00")


def test_sequences_find_previous_and_next_non_null_values_across_slices(any_spark):
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 100 + [str(n // 3) for n in range(90)]
    rows = [(key, rng.randrange(120), rng.choice([None] * 12 + [1, 2])) for key in keys]
    df = create_df(any_spark, "k string, t int, v int", rows)
    sequences = (
        PartitionedSequences.of(df, ["k"], ["t"], keep_greatest(["v"]))
        .with_previous("before", F.col("v"))
        .with_next("after", F.col("v"))
    )

    deduplicated = {(k, t): v for k, t, v in sorted(rows, key=lambda row: row[2] or 0)}

    def first_non_null(key, times):
        return next(filter(None, (deduplicated.get((key, t)) for t in times)), None)

    expected = [
        (
            k,
            t,
            v,
            first_non_null(k, range(t - 1, -1, -1)),
            first_non_null(k, range(t + 1, 120)),
        )
        for (k, t), v in deduplicated.items()
    ]
    assert_same_rows(sequences.rows.collect(), expected)


def test_find_hot_keys_flags_only_skewed_keys(spark):
    uniform_df = spark.range(90_000).selectExpr("id DIV 3 AS key")
    assert find_hot_keys(uniform_df, ["key"]) is None

    skewed_df = uniform_df.selectExpr("if(key % 3 = 0, -1, key) AS key")
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert skewed_df.filter(hot_keys.holds).filter("key = -1").count() == 30_000
    assert skewed_df.filter(hot_keys.holds).count() < 30_100
    assert hot_keys.slices == 4


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_spark, how, null_safe):
    keys = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 10 + ["a", "b"]
    df = create_df(any_spark, "n int, key string", enumerate(keys))
    lookup_df = create_df(
        any_spark, "key string, v int", [("hot", 1), ("hot", 2), (None, 3), ("a", 4)]
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how)
    expected_df = expected_df.select(
        "n", df.key, *[c for c in expected_df.columns if c == "v"]
    )
    actual_df = lookup_join(df, lookup_df, ["key"], how, null_safe)
    assert to_sorted_tuples(actual_df, *expected_df.columns) == to_sorted_tuples(
        expected_df
    )


def test_positions_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("if(id % 3 = 0, 0, id * 7 % 100) AS a", "id")
    numbered_rows = to_sorted_tuples(with_position(df, ["a", "id"]))
    assert [position for _, _, position in numbered_rows] == list(range(1000))


@pytest.mark.parametrize(
    "keys", [[], [None] * 20 + [""] * 30 + ["a"] * 5], ids=["empty", "odd"]
)
def test_page_repartitioning_sorts_and_colocates_null_and_duplicate_keys(spark, keys):
    partitioned_df = repartition_on_page_boundaries(
        create_df(spark, "key string", zip(reversed(keys))), ["key"], 1
    )
    rows = partitioned_df.select("key", F.spark_partition_id()).collect()
    assert [row.key for row in rows] == keys
    assert len(set(rows)) == len(set(keys))


def test_applying_computed_changes_reproduces_target(spark):
    before_df = create_df(
        spark, "k string, v int", [("same", None), ("gone", 1), (None, 1), ("x", None)]
    )
    after_df = create_df(
        spark, "k string, v int", [("same", None), ("new", 1), (None, 2), ("x", 0)]
    )
    changes_df = compute_changes(before_df, after_df, ["k"])
    assert changes_df.count() == 4
    assert to_sorted_tuples(
        apply_changes(before_df, changes_df, ["k"])
    ) == to_sorted_tuples(after_df)


def test_count_unmatched_rows_matches_duplicates_one_to_one(spark):
    left_df = create_df(spark, "v string", zip(["a", "a", "a", None]))
    right_df = create_df(spark, "v string", zip(["a", None, "b"]))
    assert to_sorted_tuples(count_unmatched_rows(left_df, right_df)) == [(4, 3, 2, 1)]


@pytest.mark.parametrize(
    ("forward", "expected"),
    [
        (False, {0: 0, 1: 0, 2: 2, 50: 2, 100: 100, 999: 100}),
        (True, {-999: 0, 0: 0, 1: 2, 2: 2, 50: 100, 100: 100}),
    ],
)
def test_as_of_join_matches_across_days_and_outside_timeline_range(
    spark, forward, expected
):
    def create_timestamped_df(schema, hours):
        return create_df(
            spark, schema, [(hour, START + timedelta(hours=hour)) for hour in hours]
        )

    timeline = AsOfTimeline(
        create_timestamped_df("entry int, instant timestamp", [0, 2, 100]),
        "instant",
        forward,
    )
    df = create_timestamped_df(
        "hour int, time timestamp", [-999, 0, 1, 2, 50, 100, 999]
    )
    assert to_sorted_tuples(timeline.join(df, "time"), "hour", "entry") == list(
        expected.items()
    )


def test_connected_components_of_chains_stars_and_cycles(any_spark):
    chain = random.Random(2).sample(range(150), 150)
    expected = [set(chain), set(range(200, 260)), {300, 301, 302}, {400, 401}]
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(201, 260))]
    edges += [(300, 301), (301, 302), (302, 300), (400, 401), (401, 400), (500, 500)]
    components_df = connected_components(
        create_df(any_spark, "source int, target int", edges)
    )
    actual = {}
    for node, component_id in components_df.collect():
        actual.setdefault(component_id, set()).add(node)
    assert sorted(actual.values(), key=min) == expected
    assert all(component_id in nodes for component_id, nodes in actual.items())


def metres(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (a, b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def generate_random_points(
    rng: random.Random, count: int, jitter_degrees: float
) -> list[tuple]:
    """Generate random points near a city block, the antimeridian, the equator and both poles."""
    points = []
    for _ in range(count):
        lat, lon = rng.choice([(38, -35), (60, 180), (0, 0), (90, 0), (-90, 0)])
        lon = (
            rng.uniform(-180, 180)
            if abs(lat) == 90
            else lon + rng.uniform(-jitter_degrees, jitter_degrees)
        )
        lat = max(-90.0, min(90.0, lat + rng.uniform(-jitter_degrees, jitter_degrees)))
        points.append((lat, (lon + 180) % 360 - 180))
    return points


def test_previous_nearby_event_matches_brute_force_worldwide(any_spark):
    rng = random.Random(3)
    lookback = timedelta(hours=6)
    points = generate_random_points(rng, 400, 0.002) + [(38.0, -35.0)] * 200
    events = [
        (START + timedelta(hours=rng.randrange(48)), n, *point, rng.choice("ab"))
        for n, point in enumerate(points)
    ]
    schema = "time timestamp, n int, latitude double, longitude double, kind string"
    matches_df = spatial.find_previous_nearby_event(
        create_df(any_spark, schema, events), ["kind"], ["time", "n"], 100, lookback
    )

    def find_matches(event):
        return [
            other
            for other in events
            if other < event
            and other[4] == event[4]
            and event[0] - other[0] <= lookback
            if metres(event[2:4], other[2:4]) <= 100
        ]

    expected = [
        (event[1], max(earlier)[1])
        for event in events
        if (earlier := find_matches(event))
    ]
    assert (
        sorted((row.event.n, row.match.n) for row in matches_df.collect()) == expected
    )


EVENT_SCHEMA = "time timestamp, n int, latitude double, longitude double, kind string"


@pytest.mark.parametrize("hours", [0, 6])
def test_nearby_events_match_across_grid_blocks_and_time_buckets(any_spark, hours):
    start = parse_utc("1969-12-20T00:00")
    step = timedelta(hours=hours)
    # Each event is 94 metres from the previous one and exactly at the lookback limit.
    points = [((n - 50) * 0.0006, (n * 0.0006 - 0.03) % 360 - 180) for n in range(100)]
    events = [(start + n * step, n, *point, "a") for n, point in enumerate(points)]
    events_df = create_df(any_spark, EVENT_SCHEMA, events)
    matches_df = spatial.find_previous_nearby_event(
        events_df, ["kind"], ["time", "n"], 100, step
    )
    pairs = sorted((row.event.n, row.match.n) for row in matches_df.collect())
    assert pairs == [(n, n - 1) for n in range(1, 100)]


def test_previous_nearby_event_handles_nulls_duplicates_and_empty_input(any_spark):
    def count_pairs(events):
        events_df = create_df(
            any_spark,
            EVENT_SCHEMA,
            [(time, n, 38.0, -35.0, kind) for time, n, kind in events],
        )
        matches_df = spatial.find_previous_nearby_event(
            events_df, ["kind"], ["time", "n"], 100, timedelta(hours=6)
        )
        return Counter((row.event.n, row.match.n) for row in matches_df.collect())

    null_kind = [(START, 1, None), (START, 2, None)]
    null_id = [(START, None, "a"), (START, 3, "a")]
    null_time = [(None, 4, "b"), (None, 5, "b"), (START, 6, "b")]
    duplicates = [(START, 7, "c")] * 2
    assert count_pairs(null_kind + null_id + null_time + duplicates) == Counter(
        [(2, 1), (3, None), (7, 7)]
    )
    assert not count_pairs([])


@pytest.mark.parametrize("crowded_cell", [1000, 2], ids=["direct", "descending"])
def test_nearest_value_matches_brute_force_worldwide(spark, monkeypatch, crowded_cell):
    monkeypatch.setattr(spatial, "CROWDED_CELL", crowded_cell)
    rng = random.Random(4)
    sites = generate_random_points(rng, 30, 0.002) + generate_random_points(
        rng, 300, 0.00002
    )
    candidates = [(*site, rng.randrange(100)) for site in sites]
    points = set(generate_random_points(rng, 300, 0.004))
    schema = "latitude double, longitude double"
    matches_df = spatial.find_nearest_value(
        create_df(spark, schema, points),
        create_df(spark, f"{schema}, v int", candidates),
        "v",
        200,
    )
    nearest = {
        p: min((round(metres(p, c[:2])), c[2]) for c in candidates) for p in points
    }
    expected = [(*point, *best) for point, best in nearest.items() if best[0] <= 200]
    assert 0 < len(expected) < len(points)
    assert Counter(map(tuple, matches_df.collect())) == Counter(expected)
