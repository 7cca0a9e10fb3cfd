"""End-to-end tests for the warehouse CLI, from the initial backfill to the dashboard."""

from functools import partial

import pytest

from civicmart import cli
from civicmart.cli import main
from civicmart.history import HISTORY_TABLE
from civicmart.ingest import RAW_TABLE
from civicmart.jobs.dashboard import PANELS_TABLE
from civicmart.jobs.incremental import FACT_TABLE
from civicmart.plans import FACT
from civicmart.streaming.marts import FactUpsert
from tests.publisher import ENDPOINT, TOKEN, make_fake_api
from tests.rows import (
    assert_same_frame,
    create_raw_df,
    make_raw_request,
    to_sorted_tuples,
)


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root])


@pytest.fixture
def source(spark, tmp_path):
    def write_source_table(timestamp: str, *rows: dict) -> list[str]:
        path = str(tmp_path / timestamp[:10])
        create_raw_df(spark, rows).write.parquet(path)
        return ["--portal-table", path, "--clock", timestamp]

    return write_source_table


def test_backfill_then_daily_run_end_to_end(run, source, warehouse):
    assert (
        run(
            "backfill",
            "--since",
            "2026-03-01",
            *source("2026-03-12T12:00", make_raw_request(1)),
        )
        == 0
    )
    assert run("snapshot", "--clock", "2026-03-12T12:30") == 0
    closed_request = make_raw_request(
        1, status="Closed", closed_date="2026-03-12T13:00:00"
    )
    assert (
        run("daily", *source("2026-03-13T06:00", closed_request, make_raw_request(2)))
        == 0
    )
    assert [run("dashboard"), run("merge"), run("stream", "fact")] == [0, 0, 0]

    assert warehouse.read(HISTORY_TABLE).count() == 3
    assert ("scorecards", "avg_resolution_hours", 2.0) in to_sorted_tuples(
        warehouse.read(PANELS_TABLE)
    )
    assert_same_frame(warehouse.read(FACT_TABLE), warehouse.read(FACT))
    assert_same_frame(
        warehouse.read(FactUpsert.name).drop("_loaded_at"), warehouse.read(FACT)
    )


def test_stream_ingests_pulled_pages_into_raw_table(run, warehouse, monkeypatch):
    monkeypatch.setenv(cli.TOKEN_VARIABLE, TOKEN)
    monkeypatch.setattr(
        cli, "PortalClient", partial(cli.PortalClient, get=make_fake_api(records=5))
    )
    assert run("stream", "pages") == 0
    assert (
        run("pull", "--endpoint", ENDPOINT, "--since", "2026-03-01", "--page-size", "2")
        == 0
    )
    assert run("stream", "pages") == 0
    assert warehouse.read(RAW_TABLE).count() == 5


def test_failed_data_tests_return_nonzero_exit_code(run, tmp_path, capsys):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.json").write_text('[{"unique_key": "1"}]')
    assert run("load-pages", str(tmp_path / "pages")) == 0
    assert run("build") == 1
    assert "failed: not_null on dim_agency.agency (1)" in capsys.readouterr().out
    assert run("ci", "--candidate", str(tmp_path / "candidate")) == 1


def test_custom_tests_and_retention(run, source, capsys):
    source_args = source(
        "2026-03-13T06:00", make_raw_request(1, closed_date="2026-03-01")
    )
    assert (run("daily", "--non-negative", *source_args), run("build")) == (1, 0)
    assert (
        f"failed: non_negative on {FACT}.resolution_time_hours (1)"
        in capsys.readouterr().out
    )
    assert run("retention", "--keep", "0") == 0
    assert len(capsys.readouterr().out.splitlines()) == 6


def test_named_queries_are_listed_and_written(spark, city_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "resolution_by_borough" in capsys.readouterr().out
    assert (
        main(["query", "scorecards", city_dir, "--output", str(tmp_path / "out")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
