"""Tests for warehouse table publishing and shared folder resolution."""

import re
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from civicmart.ingest import RAW_TABLE
from civicmart.plans import FACT
from civicmart.session import get_shared_folder
from civicmart.sources.layouts import PartitionLayout, key_layout, load_date_filter
from civicmart.sources.warehouse import APPEND, FULL, MERGE, Table, Warehouse
from tests.comparison import assert_same_rows
from tests.rows import (
    LOAD_2,
    create_df,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)

ROW_SCHEMA = "key string, value long"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, _deleted boolean"


def test_replace_does_not_affect_existing_readers(spark, warehouse):
    first_df = warehouse.publish_table("t", create_df(spark, ROW_SCHEMA, [("a", 1)]))
    second_df = warehouse.publish_table(
        "t", first_df.withColumn("value", F.col("value") + 1)
    )
    assert (to_sorted_tuples(first_df), to_sorted_tuples(second_df)) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert [part.number for part in warehouse.table("t").superseded()] == [1]


def test_catalog_view_exposes_latest_version_to_other_sessions(spark, tmp_path):
    spark.sql(f"CREATE DATABASE marts LOCATION '{tmp_path / 'catalog'}'")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), database="marts")
    for value in (1, 2):
        warehouse.publish_table("t", create_df(spark, ROW_SCHEMA, [("a", value)]))
        assert to_sorted_tuples(spark.newSession().table("marts.t")) == [("a", value)]
    for rows in ([(20260312,)], []):
        warehouse.publish_table(FACT, create_df(spark, "date_key long", rows))
        assert to_sorted_tuples(spark.newSession().table(f"marts.{FACT}")) == rows


def test_retention_lists_only_old_versions_and_abandoned_drafts(spark, warehouse):
    for label in "abc":
        warehouse.publish_table("t", spark.range(1), label)
        warehouse.table("log").append(spark.range(1))
    draft_path = warehouse.table("t").draft(spark.range(1), FULL).folder.path
    first_path, second_path, _ = (part.path for part in warehouse.table("t").parts())
    assert warehouse.expired(keep=1) == [first_path, draft_path]
    assert warehouse.expired(keep=0) == [first_path, second_path, draft_path]


def test_partitioned_append_to_unpartitioned_table_keeps_all_rows(spark, warehouse):
    raw_table = warehouse.table(RAW_TABLE)
    Table(spark, raw_table.folder.path).append(
        create_raw_df(spark, [make_raw_request(1)])
    )
    raw_table.append(create_raw_df(spark, [make_raw_request(2, LOAD_2)]))
    assert to_sorted_tuples(raw_table.read(), "unique_key") == [("1",), ("2",)]
    assert to_sorted_tuples(
        raw_table.read(load_date_filter(LOAD_2, None)), "unique_key"
    ) == [("2",)]


def test_small_merges_do_not_rewrite_large_table(spark, warehouse):
    table = Table(spark, f"{warehouse.root}/t", key_layout(["key"]))
    table.replace(
        spark.range(20_000).selectExpr("string(id) key", "xxhash64(id) value")
    )
    original_files = set(table.read().inputFiles())
    for value in range(3):
        table.merge(create_df(spark, CHANGE_SCHEMA, [("7", value, False)]), ["key"])
    assert [part.kind for part in table.parts()] == [FULL, MERGE, MERGE, MERGE]
    assert to_sorted_tuples(table.read().filter("key = '7'")) == [("7", 2)]
    assert len(original_files - set(table.read().inputFiles())) == 1
    assert all(table.read_part(label).count() < 1000 for label in table.labels()[1:])
    assert table.read().count() == 20_000


def test_merged_table_files_contain_only_current_rows(spark, warehouse):
    table = warehouse.table("t")
    table.replace(create_df(spark, ROW_SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    table.merge(create_df(spark, CHANGE_SCHEMA, [("a", 2, False)]), ["key"])
    table.merge(
        create_df(spark, CHANGE_SCHEMA, [("b", 0, True), ("d", 3, False)]), ["key"]
    )
    parquet_df = spark.read.schema(ROW_SCHEMA).parquet(*table.read().inputFiles())
    assert (
        to_sorted_tuples(parquet_df)
        == to_sorted_tuples(table.read())
        == [("a", 2), ("c", 1), ("d", 3)]
    )


def test_merge_moves_rows_between_partitions_and_preserves_pruning(
    spark, warehouse, capsys
):
    table = Table(
        spark, f"{warehouse.root}/t", PartitionLayout("_group", "concat('v=/', value)")
    )
    table.replace(create_df(spark, ROW_SCHEMA, [("a", 1), ("b", None), ("c", 2)]))
    table.append(create_df(spark, ROW_SCHEMA, [("d", 1), ("e", 3)]))
    table.merge(
        create_df(spark, CHANGE_SCHEMA, [("a", 2, False), ("b", 9, True)]),
        ["key"],
        "moved",
    )
    assert to_sorted_tuples(table.read()) == [("a", 2), ("c", 2), ("d", 1), ("e", 3)]
    assert to_sorted_tuples(table.read_part("moved")) == [("a", 2), ("d", 1)]
    filtered_df = table.read(F.col("_group") == "v=/2")
    filtered_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*_group", capsys.readouterr().out)
    assert to_sorted_tuples(filtered_df) == [("a", 2), ("c", 2)]


def test_retention_keeps_partitions_not_rewritten_by_merges(spark, warehouse):
    table = Table(spark, f"{warehouse.root}/t", PartitionLayout("_group", "key"))
    table.replace(create_df(spark, ROW_SCHEMA, [("a", 0), ("b", 0)]))
    for value in (1, 2):
        table.merge(create_df(spark, CHANGE_SCHEMA, [("a", value, False)]), ["key"])
    first_path, second_path, _ = (part.path for part in table.parts())
    assert warehouse.expired(keep=2) == []
    assert warehouse.expired(keep=1) == [f"{first_path}/_group=a"]
    assert warehouse.expired(keep=0) == [f"{first_path}/_group=a", second_path]


def test_merge_part_with_unapplied_changes_requires_rebuild(spark, warehouse):
    table = warehouse.table("t")
    table.replace(create_df(spark, ROW_SCHEMA, [("a", 1)]))
    table.draft(
        create_df(spark, CHANGE_SCHEMA, [("b", 1, False)]), MERGE, key=["key"]
    ).publish()
    for operation in (table.read, warehouse.expired):
        with pytest.raises(ValueError, match="rebuild"):
            operation()


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.publish_table("t", spark.range(3))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('x')) id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.publish_table("t", failing_df)
    assert to_sorted_tuples(warehouse.read("t")) == [(0,), (1,), (2,)]


def test_draft_is_not_visible_until_published(spark, warehouse):
    table = warehouse.table("t")
    draft = table.draft(spark.range(1), APPEND)
    with pytest.raises(FileNotFoundError):
        table.read()
    draft.publish()
    assert to_sorted_tuples(table.read()) == [(0,)]


def test_labelled_write_is_idempotent(spark, warehouse):
    table = warehouse.table("t")
    for label in ("monday", "monday", "tuesday", None, None):
        table.append(spark.range(1), label)
    assert table.read().count() == 4


def test_rejects_path_traversal_in_label(spark, warehouse):
    with pytest.raises(ValueError, match="label"):
        warehouse.table("t").append(spark.range(1), "../elsewhere")


def test_merges_insert_update_and_delete(spark, warehouse):
    table, expected = warehouse.table("t"), {}
    for changes in [
        [("a", 1, False), ("b", 1, False), (None, 1, False), ("never", 0, True)],
        [("a", 2, False), ("b", 0, True)],
        [("b", 3, False), (None, 3, False)],
        [("a", 0, True), ("c", 4, False)],
        [(None, 0, True)],
    ]:
        table.merge(create_df(spark, CHANGE_SCHEMA, changes), ["key"])
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert_same_rows(
            table.read().collect(), [row for row in expected.items() if row[1]]
        )
    assert [part.kind for part in table.parts()] == [FULL, MERGE, MERGE, MERGE, MERGE]
    with pytest.raises(ValueError, match="kept by key"):
        table.append(create_df(spark, ROW_SCHEMA, []))


def test_external_files_are_read_in_place_and_not_modified(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    spark.range(2).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    table = warehouse.table("t")
    table.adopt(str(source_dir), spark.range(1).schema)
    table.append(spark.range(2, 3))
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    assert to_sorted_tuples(table.replace(spark.range(1))) == [(0,)]
    assert sorted(source_dir.iterdir()) == original_files
    with pytest.raises(FileExistsError):
        table.adopt(str(source_dir), spark.range(1).schema)


def test_plain_session_cleans_up_intermediate_files_on_exit(tmp_path):
    script = f"""
from pyspark.sql import SparkSession
from civicmart.session import checkpoint, stored

settings = {{"spark.checkpoint.dir": "{tmp_path}", "spark.ui.enabled": "false"}}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
assert stored(checkpoint(spark.range(3))).count() == 3
"""
    (tmp_path / "not ours").touch()
    # Reading the output to EOF also waits for the JVM, which exits shortly after Python.
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, check=True, capture_output=True, cwd=Path(__file__).parents[1]
    )
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["not ours"]


def _make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_is_resolved_from_session():
    assert (
        get_shared_folder(
            _make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/x"})
        )
        == "hdfs:/x"
    )
    assert Path(get_shared_folder(_make_fake_session("local[2]", {}))).is_absolute()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_make_fake_session(master, {}))
