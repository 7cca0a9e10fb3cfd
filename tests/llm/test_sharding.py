"""Tests comparing min-cost flow with brute force, and resharded rows and files with their input."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicmart.llm import sharding
from civicmart.llm.flow import Arc, min_cost_flow
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    make_document_rows,
    generate_text,
)
from tests.rows import to_sorted_tuples


def assert_contiguous_slots(sharded_df):
    slots = to_sorted_tuples(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def get_shard_sizes(sharded_df):
    return dict(sharded_df.groupBy("shard").agg(F.sum(sharding.row_size())).collect())


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_flow_solves_assignment_problems(seed):
    rng, n = random.Random(seed), 5
    costs = [[rng.randrange(9) for _ in range(n)] for _ in range(n)]
    arcs = [Arc(i, n + j, 1, costs[i][j]) for i in range(n) for j in range(n)]
    arcs += [
        arc for i in range(n) for arc in (Arc("s", i, 1, 0), Arc(n + i, "t", 1, 0))
    ]
    flows = min_cost_flow(arcs, "s", "t")
    min_cost = min(
        sum(costs[i][j] for i, j in enumerate(assignment))
        for assignment in permutations(range(n))
    )
    assert (
        sum(flows) == 3 * n
        and sum(f * arc.cost for f, arc in zip(flows, arcs)) == min_cost
    )


@pytest.mark.parametrize("old, new", [(1, 7), (7, 1), (12, 9), (2000, 3000)])
def test_transfers_move_only_data_exceeding_capacity(old, new):
    rng = random.Random(old)
    sizes = {shard: rng.randrange(10**12) for shard in range(old)}
    capacities = [
        sum(sizes.values()) // new + rng.randrange(1, 10**9) for _ in range(new)
    ]
    sent, received, moved = Counter(), Counter(), 0
    for source, shard, size in sharding.plan_transfers(
        sizes, capacities, lambda shard: shard % 3
    ):
        sent[source] += size
        received[shard] += size
        moved += size * (source != shard)
    assert sent == sizes and all(
        size <= capacities[shard] for shard, size in received.items()
    )
    assert moved == sum(sizes.values()) - sum(map(min, sizes.values(), capacities))


def test_transfers_prefer_same_rack():
    transfers = sharding.plan_transfers({0: 20, 1: 20}, [10] * 4, "abba".__getitem__)
    assert transfers == [(0, 0, 10), (0, 3, 10), (1, 1, 10), (1, 2, 10)]
    with pytest.raises(ValueError, match="cannot hold"):
        sharding.plan_transfers({0: 21}, [10, 10])


def test_shards_are_balanced_despite_duplicate_row_skew(any_spark):
    texts = [generate_text("hot" if n % 3 == 0 else n // 6, 20) for n in range(1500)]
    rows = [
        (doc_id if doc_id % 3 else 0, *fields)
        for doc_id, *fields in make_document_rows(texts)
    ]
    docs = create_documents_df(any_spark, rows + EDGE_CASE_ROWS)
    input_df = docs.selectExpr(
        "*", "if(doc_id < 1200, 0, nullif(doc_id % 2 * 50, 0)) shard", "'x' slot"
    )
    sharded_df = sharding.assign_shards(input_df, 8).cache()
    sizes = get_shard_sizes(sharded_df)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )
    assert_same_rows(
        to_sorted_tuples(sharded_df, "doc_id", "text"),
        to_sorted_tuples(docs, "doc_id", "text"),
    )
    assert (
        len(
            set(
                to_sorted_tuples(
                    sharded_df.filter(sharded_df.text == texts[1]), "shard"
                )
            )
        )
        == 1
    )
    assert_contiguous_slots(sharded_df)
    assert_extra_columns_preserved(sharded_df, docs)
    sharded_df.unpersist()


def test_reshard_rewrites_only_affected_files(spark, tmp_path):
    (tmp_path / "old shards").mkdir()
    files = [str(tmp_path / "old shards" / f"{shard}.parquet") for shard in range(2)]
    for file, ids in zip(files, (range(10), range(10, 30))):
        pq.write_table(
            pa.table({"doc_id": ids, "text": [f"{n:04}" for n in ids]}), file
        )

    first_paths = sharding.reshard_files(spark, files, str(tmp_path / "first"), 3)
    assert first_paths == [
        files[0],
        *(f"{tmp_path}/first/shard={shard}" for shard in (1, 2)),
    ]
    second_paths = sharding.reshard_files(
        spark, first_paths, str(tmp_path / "next"), [0, 999, 999], int
    )
    assert second_paths[0] is None and len(set(second_paths) & set(first_paths)) == 1
    for paths in (first_paths, second_paths):
        sharded_df = sharding.read_shards(spark, paths)
        assert to_sorted_tuples(sharded_df, "doc_id", "text") == [
            (n, f"{n:04}") for n in range(30)
        ]
        assert_contiguous_slots(sharded_df)


def test_handles_empty_table_and_text_larger_than_shard(spark):
    assert not sharding.assign_shards(
        sharding.with_file_numbers(create_documents_df(spark, [])), 4
    ).collect()
    docs = sharding.with_file_numbers(
        create_documents_df(spark, make_document_rows(["é" * 1_000_000, "a", None]))
    )
    assert sorted(get_shard_sizes(sharding.assign_shards(docs, 4)).values()) == [
        16,
        17,
        2_000_016,
    ]
