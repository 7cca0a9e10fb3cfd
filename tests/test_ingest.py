"""Tests for backfills, page ingestion and archives, using synthetic records and malformed pages."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from civicmart.ingest import RAW_TABLE, archive, queries
from civicmart.ingest.backfill import backfill
from civicmart.ingest.landing import LEDGER_TABLE, QUARANTINE_TABLE, load_pages
from civicmart.schemas import API_PAGES, RAW_REQUESTS, SOURCE_FIELDS
from civicmart.sources.inputs import read_input
from civicmart.sources.portal import (
    CreationWindow,
    LoadError,
    TablePortal,
    lookback_start,
)
from tests.failures import Crash, crash_before_publishing
from tests.rows import (
    LOAD_1,
    LOAD_2,
    assert_same_frame,
    parse_utc,
    create_df,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)

SINCE = date(2026, 3, 1)


def make_table_portal(spark, created_dates: dict) -> TablePortal:
    rows = [
        (key, created_date, "unknown field")
        for key, created_date in created_dates.items()
    ]
    return TablePortal(
        create_df(spark, "unique_key string, created_date string, extra string", rows)
    )


def make_flaky_portal(
    portal: TablePortal, key: str, num_failures: int, log_path: Path
) -> TablePortal:
    """Return a portal that fails the first ``num_failures`` reads of the page starting at ``key``.

    Every read appends the page's first key to ``log_path``.
    """

    def read_page(rows):
        first_key = rows["unique_key"][0].as_py()
        with log_path.open("a") as file:
            file.write(first_key)
        if first_key == key and log_path.read_text().count(key) <= num_failures:
            raise OSError("unreachable")
        return rows

    return replace(portal, read_page=read_page, retry_waits=(0, 0))


@pytest.mark.parametrize("page_size", [1, 3, 6, 1000])
def test_backfill_with_tied_timestamps_is_independent_of_page_size(
    spark, warehouse, page_size
):
    expected = dict.fromkeys("abcd", "2026-03-01T00:00:00.000")
    expected |= {"e": "2026-02-28T21:00:00-03:00", "f": " 2031-01-01"}
    excluded = {"g": "2026-03-01T00:00:00+01:00", "h": None, "i": "N/A"}
    raw_table = warehouse.table(RAW_TABLE)
    assert (
        backfill(
            make_table_portal(spark, expected | excluded),
            raw_table,
            SINCE,
            LOAD_1,
            page_size,
        )
        == 6
    )
    assert raw_table.read().schema == RAW_REQUESTS
    assert to_sorted_tuples(
        raw_table.read(), "unique_key", "created_date", "agency", "_loaded_at"
    ) == [(key, created_date, None, LOAD_1) for key, created_date in expected.items()]


def test_pages_are_full_and_in_creation_order_across_partitions(spark):
    created_dates = {f"{999 - n}": f"2026-03-{1 + n // 40:02}" for n in range(200)}
    pages_df = make_table_portal(spark, created_dates).pages(CreationWindow(SINCE), 3)
    assert pages_df.rdd.getNumPartitions() == 5
    page_keys = [
        [record.unique_key for record in row.records] for row in pages_df.collect()
    ]
    assert list(map(len, page_keys)) == [3] * 66 + [2]
    assert sum(page_keys, []) == sorted(
        created_dates, key=lambda key: (created_dates[key], key)
    )


def test_repeated_backfill_load_refetches_unless_resuming(
    spark, awkward_dir, warehouse
):
    row_counts = [
        queries.backfill_load(spark, awkward_dir, target=warehouse, name=name).count()
        for name in (None, None, "resumed", "resumed")
    ]
    assert [count / row_counts[0] for count in row_counts] == [1, 2, 3, 3]


def test_new_backfill_appends_and_completed_backfill_is_noop(spark, warehouse):
    portal = make_table_portal(spark, {"a": "2026-03-02"})
    raw_table = warehouse.table(RAW_TABLE)
    assert backfill(portal, raw_table, SINCE, LOAD_1) == 1
    assert backfill(portal, raw_table, SINCE, LOAD_2) == 0
    assert backfill(portal, raw_table, SINCE, LOAD_2, name="again") == 1
    assert to_sorted_tuples(raw_table.read(), "_loaded_at") == [(LOAD_1,), (LOAD_2,)]


def test_read_appended_excludes_earlier_rows_with_same_load_time(spark, warehouse):
    raw_table = warehouse.table(RAW_TABLE)
    backfill(
        make_table_portal(spark, {"replaced": "2026-03-02"}), raw_table, SINCE, LOAD_1
    )
    raw_table.replace(create_raw_df(spark, [make_raw_request("a", LOAD_1)]))
    assert raw_table.read_appended().isEmpty()
    for name in ("first", "second"):
        backfill(
            make_table_portal(spark, {"b": "2026-03-02"}),
            raw_table,
            SINCE,
            LOAD_1,
            name=name,
            piece_days=7,
        )
    assert raw_table.read_appended().schema == RAW_REQUESTS
    assert to_sorted_tuples(raw_table.read_appended(), "unique_key") == [("b",), ("b",)]


def test_missing_unique_key_fails_backfill_chunk(spark, warehouse):
    portal = make_table_portal(spark, {"a": "2026-03-02", None: "2026-03-03"})
    with pytest.raises(LoadError, match="1 of 2 records have no unique_key"):
        backfill(portal, warehouse.table(RAW_TABLE), SINCE, LOAD_1)
    assert not warehouse.table(RAW_TABLE).exists()


def test_empty_backfill_fails_and_can_be_retried(spark, warehouse):
    raw_table = warehouse.table(RAW_TABLE)
    with pytest.raises(LoadError, match="no records"):
        backfill(
            make_table_portal(spark, {"a": "2026-02-01"}),
            raw_table,
            SINCE,
            LOAD_1,
            piece_days=7,
        )
    assert (
        backfill(
            make_table_portal(spark, {"a": "2026-03-01"}),
            raw_table,
            SINCE,
            LOAD_1,
            piece_days=7,
        )
        == 1
    )


def test_only_failed_page_is_retried(spark, warehouse, tmp_path):
    healthy_portal = make_table_portal(spark, dict.fromkeys("abcdef", "2026-03-07"))
    portal = make_flaky_portal(healthy_portal, "c", 2, tmp_path / "log")
    assert backfill(portal, warehouse.table(RAW_TABLE), SINCE, LOAD_1, page_size=2) == 6
    assert (tmp_path / "log").read_text() == "accce"


def test_backfill_fails_after_three_page_attempts_and_resumes_on_rerun(
    spark, warehouse, tmp_path
):
    healthy_portal = make_table_portal(spark, {"a": "2026-03-07", "b": "2026-03-08"})
    portal = make_flaky_portal(healthy_portal, "b", 5, tmp_path / "log")
    with pytest.raises((PySparkException, Py4JJavaError), match="unreachable"):
        backfill(portal, warehouse.table(RAW_TABLE), SINCE, LOAD_1, piece_days=7)
    assert (tmp_path / "log").read_text() == "abbb"

    backfill(portal, warehouse.table(RAW_TABLE), SINCE, LOAD_2, piece_days=7)
    loaded_rows = to_sorted_tuples(
        warehouse.read(RAW_TABLE), "unique_key", "_loaded_at"
    )
    assert loaded_rows == [("a", LOAD_1), ("b", LOAD_2)]


def test_lookback_uses_utc_days():
    assert lookback_start(parse_utc("2026-04-01T00:30"), 1) == date(2026, 3, 31)


def create_api_pages_df(spark, bodies: dict, status: int | None = 200):
    rows = [
        (page_id, 1, 0, 10, 1, status, LOAD_1, body) for page_id, body in bodies.items()
    ]
    return create_df(spark, API_PAGES, rows)


def test_each_page_is_fully_loaded_or_quarantined(spark, warehouse):
    valid_body = '[{"unique_key": 1, "city": "\\u00e9\\n", "borough": {"a": [true]}, "City": "x"}]'
    pages_df = create_api_pages_df(
        spark,
        {
            1: valid_body,
            2: "[]",
            3: '[{"unique_key": "2"}, {"nested": {"unique_key": "3"}}]',
            4: valid_body[:-1],
            5: valid_body + valid_body,
            6: '{"unique_key": "4"}',
            7: None,
        },
    )
    failed_df = create_api_pages_df(spark, {8: valid_body}, 503).union(
        create_api_pages_df(spark, {9: valid_body}, None)
    )
    load_pages(pages_df.union(pages_df).union(failed_df), warehouse)
    assert to_sorted_tuples(
        warehouse.read(RAW_TABLE), "unique_key", "city", "borough", "_loaded_at"
    ) == [("1", "é\n", '{"a":[true]}', LOAD_1)]
    assert dict(
        to_sorted_tuples(warehouse.read(QUARANTINE_TABLE), "page_id", "reason")
    ) == {
        3: "missing_unique_key",
        **dict.fromkeys([4, 5, 6, 7], "not_an_array_of_objects"),
        8: "http_error",
        9: "no_response",
    }


def test_json_numbers_preserve_source_text(spark, warehouse):
    literals = ["40.70", "1e3", "12345678.5", "-73.123456789012345678", "-0", "1E999"]
    literals.append('{"a":[1.50,"2"]}')
    bodies = [
        f'[{{"city": "1.50, \\"2.0]", "unique_key": {n}, "latitude" : {text}\n}}]'
        for n, text in enumerate(literals)
    ]
    bodies += [
        f'[{{"unique_key": {text}}}]' for text in ("01", "1.", "+1", "NaN", '"1", 2: 3')
    ]
    load_pages(create_api_pages_df(spark, dict(enumerate(bodies))), warehouse)
    assert to_sorted_tuples(
        warehouse.read(RAW_TABLE), "unique_key", "latitude", "city"
    ) == [(str(n), text, '1.50, "2.0]') for n, text in enumerate(literals)]


def test_loads_page_with_long_strings_and_no_json_numbers(spark, warehouse):
    description = '"quoted" \\ 1.0,\n' * 2000
    body = json.dumps(
        [{"unique_key": "1", "resolution_description": description}] * 100
    )
    load_pages(create_api_pages_df(spark, {1: body}), warehouse)
    assert (
        to_sorted_tuples(warehouse.read(RAW_TABLE), "resolution_description")
        == [(description,)] * 100
    )


def test_empty_file_is_rejected_and_refetched_file_is_revalidated(warehouse, tmp_path):
    landing_dir = tmp_path / "landed pages"
    landing_dir.mkdir()
    (landing_dir / "1.json").write_text("")
    with pytest.raises(LoadError, match="not_an_array_of_objects"):
        load_pages(str(landing_dir), warehouse, strict=True)

    (landing_dir / "2.json").write_text('[{"unique_key": "2"')
    load_pages(str(landing_dir), warehouse)
    (landing_dir / "2.json").write_text('[{"unique_key": "2"}]')
    load_pages(str(landing_dir), warehouse)
    assert to_sorted_tuples(warehouse.read(RAW_TABLE), "unique_key") == [("2",)]
    quarantined_files = to_sorted_tuples(warehouse.read(QUARANTINE_TABLE), "page_file")
    assert [path[-6:] for (path,) in quarantined_files] == ["1.json", "2.json"]


def test_strict_loading_fails_before_anything_is_written(spark, warehouse):
    pages_df = create_api_pages_df(spark, {1: '[{"unique_key": "1"}]', 2: "<html>"})
    with pytest.raises(LoadError, match="Page 2 was rejected"):
        load_pages(pages_df, warehouse, strict=True)
    assert not warehouse.table(RAW_TABLE).exists()


@pytest.mark.parametrize("table", [QUARANTINE_TABLE, LEDGER_TABLE, RAW_TABLE])
def test_interrupted_load_resumes_without_duplicates(spark, warehouse, table):
    pages_df = create_api_pages_df(spark, {1: '[{"unique_key": "1"}]', 2: "["})
    with crash_before_publishing(table), pytest.raises(Crash):
        load_pages(pages_df, warehouse)
    load_pages(
        pages_df.union(create_api_pages_df(spark, {3: '[{"unique_key": "3"}]'})),
        warehouse,
    )
    load_pages(pages_df, warehouse)
    assert to_sorted_tuples(warehouse.read(RAW_TABLE), "unique_key") == [("1",), ("3",)]
    assert to_sorted_tuples(warehouse.read(QUARANTINE_TABLE), "page_id") == [(2,)]


def test_page_files_are_loaded_exactly_once(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "1.json").write_text(json.dumps([{"unique_key": "1"}] * 2, indent=2))
    (landing_dir / "2.json").write_text('[{"unique_key": "2"')
    load_pages(str(landing_dir), warehouse)
    (landing_dir / "3.json").write_text('[{"unique_key": "3"}]')
    load_pages(str(landing_dir), warehouse)
    assert to_sorted_tuples(warehouse.read(RAW_TABLE), "unique_key") == [
        ("1",),
        ("1",),
        ("3",),
    ]
    [(quarantined_file,)] = to_sorted_tuples(
        warehouse.read(QUARANTINE_TABLE), "page_file"
    )
    assert quarantined_file.endswith("2.json")


def test_archive_has_one_json_array_per_page_and_round_trips(
    spark, warehouse, awkward_dir, tmp_path
):
    source_df = read_input(spark, awkward_dir, "portal_requests").select(*SOURCE_FIELDS)
    archive_dir = tmp_path / "archive"
    archive.export_pages(source_df.repartition(3), str(archive_dir), page_size=50)

    def sort_key(record):
        return record.created_date is None, record.created_date, record.unique_key

    records = [record.asDict() for record in sorted(source_df.collect(), key=sort_key)]
    for offset in range(0, len(records), 50):
        [file] = (archive_dir / f"page_offset={offset}").glob("part-*")
        assert (
            json.loads(file.read_text(encoding="utf-8"))
            == records[offset : offset + 50]
        )

    assert_same_frame(
        archive.read_archive(spark, str(archive_dir)).select(*SOURCE_FIELDS), source_df
    )
    load_pages(str(archive_dir), warehouse, strict=True)
    assert_same_frame(warehouse.read(RAW_TABLE).drop("_loaded_at"), source_df)
    assert to_sorted_tuples(
        archive.get_source_page(source_df, offset=70, limit=3), "position", "unique_key"
    ) == [(position, records[position]["unique_key"]) for position in (70, 71, 72)]


def test_reading_corrupt_archive_raises(spark, tmp_path):
    (tmp_path / "page_offset=3000").mkdir()
    (tmp_path / "page_offset=3000" / "part-0.txt").write_text('[{"unique_key": "1"},')
    with pytest.raises(PySparkException, match="page at 3000 is damaged"):
        archive.read_archive(spark, str(tmp_path)).collect()
