"""HTTP client for API pulls. It runs inside Spark tasks and needs only the standard library."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

# Seconds to wait before the second and third attempts to fetch a page.
RETRY_BACKOFF_SECONDS = (1.0, 2.0)
TIMEOUT_SECONDS = 120
# Request header for the API access token.
TOKEN_HEADER = "X-App-Token"

# HTTP status code and body; both are None if no response was received.
Reply = tuple[int | None, str | None]


def http_get(url: str, headers: Mapping[str, str]) -> Reply:
    """Send a GET request. Failures are returned rather than raised so they can be recorded."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.reason
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class PortalClient:
    """Client for the publisher's paginated API.

    A pull is split across ``lanes`` tasks, which share the ``requests_per_second`` rate limit.
    """

    endpoint: str
    token: str | None = field(default=None, repr=False)
    lanes: int = 8
    requests_per_second: float = 8.0
    retry_waits: tuple[float, ...] = RETRY_BACKOFF_SECONDS
    get: Callable[[str, Mapping[str, str]], Reply] = http_get

    def page_url(self, start: date, end: date | None, offset: int, limit: int) -> str:
        """Build a page URL. The ``unique_key`` sort tiebreaker keeps pagination stable."""
        predicates = [f"created_date >= '{start}T00:00:00'"]
        if end is not None:
            predicates.append(f"created_date < '{end}T00:00:00'")
        query = {
            "$where": " AND ".join(predicates),
            "$order": "created_date, unique_key",
            "$limit": limit,
            "$offset": offset,
        }
        return f"{self.endpoint}?{urlencode(query)}"

    def read_lane(
        self, first_page: int, start: date, end: date | None, limit: int
    ) -> Iterator[dict]:
        """Yield responses from ``first_page`` until a page is partial, malformed or out of retries.

        Pages are assigned to tasks round-robin, which balances the load despite date skew.
        """
        for offset in count(first_page * limit, self.lanes * limit):
            responses = self._attempts(self.page_url(start, end, offset, limit))
            for response in responses:
                yield {"page_offset": offset, "page_limit": limit, **response}
            if not _is_full_page(responses[-1], limit):
                return

    def _attempts(self, url: str) -> list[dict]:
        headers = {TOKEN_HEADER: self.token} if self.token else {}
        responses = []
        for attempt, delay in enumerate((0.0, *self.retry_waits), start=1):
            time.sleep(delay)
            next_request_at = time.monotonic() + self.lanes / self.requests_per_second
            status, body = self.get(url, headers)
            now = datetime.now(UTC)
            responses.append(
                dict(attempt=attempt, http_status=status, fetched_at=now, body=body)
            )
            time.sleep(max(0.0, next_request_at - time.monotonic()))
            if status == HTTPStatus.OK:
                break
        return responses


def _is_full_page(response: Mapping, limit: int) -> bool:
    if response["http_status"] != HTTPStatus.OK:
        return False
    try:
        records = json.loads(response["body"] or "")
    except ValueError:
        return False
    return isinstance(records, list) and len(records) >= limit
