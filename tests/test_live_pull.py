"""Tests for HTTP ingestion, with GET requests stubbed."""

import io
from datetime import date
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse

import pytest

from civicmart.ingest import RAW_TABLE
from civicmart.ingest.backfill import backfill
from civicmart.ingest.live import LANDING_TABLE, HttpPortal
from civicmart.sources import http_client
from civicmart.sources.http_client import PortalClient
from civicmart.sources.portal import LoadError
from tests.publisher import ENDPOINT, TOKEN, make_fake_api
from tests.rows import LOAD_1, to_sorted_tuples

SINCE = date(2026, 3, 1)


def make_http_portal(warehouse, get) -> HttpPortal:
    client = PortalClient(
        ENDPOINT, TOKEN, 3, requests_per_second=1e6, retry_waits=(0, 0), get=get
    )
    return HttpPortal(client, warehouse.table(LANDING_TABLE))


@pytest.mark.parametrize("records", [19, 20])
def test_parallel_workers_load_each_record_once_and_log_failed_attempts(
    warehouse, records
):
    portal = make_http_portal(
        warehouse, make_fake_api(records, {4: [(None, None), (429, "slow down")]})
    )
    backfill(portal, warehouse.table(RAW_TABLE), SINCE, LOAD_1, page_size=2)
    keys = [
        int(key) for (key,) in to_sorted_tuples(warehouse.read(RAW_TABLE), "unique_key")
    ]
    assert sorted(keys) == list(range(records))
    attempts_df = warehouse.read(LANDING_TABLE).filter("page_offset = 4")
    assert to_sorted_tuples(attempts_df, "attempt", "http_status") == [
        (1, None),
        (2, 429),
        (3, 200),
    ]


@pytest.mark.parametrize(
    "replies", [[(503, "")] * 3, [(200, "<html>")]], ids=["down", "not json"]
)
def test_missing_page_fails_backfill(warehouse, replies):
    portal = make_http_portal(warehouse, make_fake_api(9, {2: list(replies)}))
    with pytest.raises(LoadError, match="incomplete"):
        backfill(portal, warehouse.table(RAW_TABLE), SINCE, LOAD_1, page_size=2)
    assert warehouse.read(LANDING_TABLE).filter("page_offset = 2").count() == len(
        replies
    )
    assert not warehouse.table(RAW_TABLE).exists()


@pytest.mark.parametrize(
    "replies", [[(503, "")] * 3, [(200, "[{}, {}]")]], ids=["down", "no key"]
)
def test_failed_backfill_resumes_at_missing_page(warehouse, replies):
    raw_table = warehouse.table(RAW_TABLE)
    with pytest.raises(LoadError, match="incomplete"):
        backfill(
            make_http_portal(warehouse, make_fake_api(19, {8: list(replies)})),
            raw_table,
            SINCE,
            LOAD_1,
            2,
        )
    assert (
        backfill(
            make_http_portal(warehouse, make_fake_api(19)), raw_table, SINCE, LOAD_1, 2
        )
        == 19
    )
    assert len(set(to_sorted_tuples(raw_table.read(), "unique_key"))) == 19
    offsets = [
        offset
        for (offset,) in to_sorted_tuples(warehouse.read(LANDING_TABLE), "page_offset")
    ]
    assert [offsets.count(offset) for offset in (0, 2, 4, 6, 10, 12, 16, 18)] == [1] * 8


def test_page_url_includes_date_filter_order_and_pagination():
    client = PortalClient(ENDPOINT, TOKEN)
    date_filter = (
        "created_date >= '2026-03-01T00:00:00' AND created_date < '2026-03-08T00:00:00'"
    )
    assert parse_qs(
        urlparse(client.page_url(SINCE, date(2026, 3, 8), 6000, 3000)).query
    ) == {
        "$where": [date_filter],
        "$order": ["created_date, unique_key"],
        "$limit": ["3000"],
        "$offset": ["6000"],
    }
    assert TOKEN not in repr(client)


def test_client_applies_per_worker_rate_limit_and_retry_backoff(monkeypatch):
    class FakeClock:
        now = 0.0

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    clock = FakeClock()
    request_times = []
    fake_api = make_fake_api(5, {4: [(500, "")] * 2})

    def get(url, headers):
        request_times.append(clock.now)
        return fake_api(url, headers)

    monkeypatch.setattr(http_client, "time", clock)
    client = PortalClient(ENDPOINT, TOKEN, lanes=4, requests_per_second=8, get=get)
    offsets = [
        response["page_offset"] for response in client.read_lane(0, SINCE, None, 1)
    ]
    assert offsets == [0, 4, 4, 4, 8]
    assert request_times == [0.0, 0.5, 2.0, 4.5, 5.0]


def test_http_get_returns_status_and_body_without_raising(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    outcomes = [
        FakeResponse("é".encode()),
        HTTPError(ENDPOINT, 503, "Busy", {}, None),
        URLError("x"),
    ]

    def fake_urlopen(request, timeout):
        assert request.get_header("X-app-token") == TOKEN
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(http_client, "urlopen", fake_urlopen)
    responses = [
        http_client.http_get(ENDPOINT, {"X-App-Token": TOKEN}) for _ in range(3)
    ]
    assert responses == [(200, "é"), (503, "Busy"), (None, None)]
