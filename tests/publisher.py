"""Fake HTTP GET for the publisher's API. The endpoint and token are dummy values."""

import json
from urllib.parse import parse_qs, urlparse

ENDPOINT = "https://portal.example/requests.json"
TOKEN = "made-up-token"


def make_fake_api(records: int, queued_responses: dict[int, list] | None = None):
    """Return a fake GET serving numbered records, after any ``queued_responses`` for the offset."""
    queued_responses = queued_responses or {}

    def get(url, headers):
        query = {
            name: values[0] for name, values in parse_qs(urlparse(url).query).items()
        }
        offset = int(query["$offset"])
        limit = int(query["$limit"])
        if headers != {"X-App-Token": TOKEN}:
            return 403, "{}"
        if queued_responses.get(offset):
            return queued_responses[offset].pop(0)
        keys = range(records)[offset : offset + limit]
        return 200, json.dumps([{"unique_key": str(key)} for key in keys])

    return get
