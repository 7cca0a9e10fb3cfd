"""Small input tables with a high density of query edge cases.

All values, including the malformed text and JSON, are synthetic. They are sampled from small
value sets, so ties, duplicates, nulls and timestamps exactly on a boundary are common.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from civicmart.schemas import SOURCE_FIELDS
from civicmart.sources.inputs import INPUT_SCHEMAS, input_path

MICROSECOND = timedelta(microseconds=1)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "N/A",
    "2026",
    "2026-02-30",
    "2026-3-1",
    "2026-03-01T10:00",
    "2026-03-01T24:00:00",
    "2026-03-01T10:00:00\n",
    "2026-03-01T10:00:00 UTC",
    "1900-01-01T00:00:00.000",
    "2009-12-31T23:59:59.999",
    "2030-01-01T00:00:00.000",
    "2026-02-15",
    "2026-03-12",
    "2026-03-31",
    "2026-04-01T00:00:00Z",
    "  2026-03-31 00:00:00 ",
    "2026-03-11T22:00:00-03:00",
    "2026-03-12T01:00:00.123456+02:00",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1.5d",
    "0x10",
    "38,1",
    "381.2",
    "0",
    "-0.0",
]
TEXT_VALUES_BY_COLUMN = {
    "agency": (["A", "A", "B", "C"], [None, "a", "", "A "]),
    "agency_name": (["Agency"], ["Agency"]),
    "complaint_type": (
        ["Noise", "Noise", "Heat", "Straße"],
        [None, "noise ", "", "￮", "😀"],
    ),
    "descriptor": (["Loud", "Cold"], [None, "", " LOUD", "Loud "]),
    "borough": (["NORTH", "NORTH", "SOUTH"], [None, "North", "Unspecified"]),
    "incident_zip": (
        ["10001", "10001", "10002"],
        [None, None, "00000", "1000", "10001\n", "١٢٣٤٥"],
    ),
    "city": (["Town", "town"], [None, "  "]),
    "status": (["Open", "Closed", "Pending"], [None, " closed ", "Unknown"]),
    "resolution_description": (
        [None, "Fixed it."],
        ['Said "no"\\\n🏠', "", "long note " * 3000],
    ),
    "council_district": (["1"], [None, "2"]),
}
# Values that violate the key checks; only loaded from March 12 onward.
CONFLICTING_ATTRIBUTES = [
    {"agency_name": "Renamed"},
    {"agency_name": None},
    {"complaint_type": "a-b", "descriptor": "c"},
    {"complaint_type": "a", "descriptor": "b-c"},
    {"borough": "NORTH", "incident_zip": "1-2", "incident_address": "3"},
    {"borough": "NORTH", "incident_zip": "1", "incident_address": "2-3"},
]
# A city block, the antimeridian, a pole, and the intersection of the equator and prime meridian.
CLUSTER_CENTRES = [
    (38.0, -35.0),
    (38.0, -35.0),
    (-17.0, 180.0),
    (89.9995, 0.0),
    (0.0, 0.0),
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, input_path(str(data_dir), name))
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    raw_rows = generator.raw_requests()
    portal_rows = generator.portal_requests(raw_rows)
    category_mapping = [
        ("Noise", "Loud"),
        ("Noise", "Din"),
        ("Noise", "Din"),
        ("Heat", None),
        (None, "X"),
    ]
    return {
        "raw_requests": raw_rows,
        "portal_requests": portal_rows,
        "api_pages": generator.api_pages(portal_rows),
        "status_history": generator.status_history(),
        "load_runs": generator.load_runs(),
        "complaint_categories": [
            {"complaint_type": complaint_type, "category": category}
            for complaint_type, category in [
                *category_mapping,
                ("Straße", "Other"),
                ("Unused", "Y"),
            ]
        ],
    }


class _RandomDataGenerator(random.Random):
    def sometimes(
        self, probability: float, edge_cases: list, default: object
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def instant(self, start_day: int, num_days: int) -> datetime:
        """Return a random timestamp on a six-hour boundary, occasionally off by a microsecond."""
        offset = timedelta(days=start_day, hours=6 * self.randrange(4 * num_days))
        return NEW_YEAR + offset + self.sometimes(0.2, [-1, 1], 0) * MICROSECOND

    def time_text(self, timestamp: datetime | None) -> str | None:
        return self.sometimes(
            0.1, EDGE_CASE_TIMESTAMPS, timestamp and f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}"
        )

    def point(self, street_number: int) -> dict:
        latitude, longitude = CLUSTER_CENTRES[street_number % len(CLUSTER_CENTRES)]
        longitude_step = 30 if latitude > 89 else 0.0004
        latitude = min(latitude + self.randint(-5, 5) * 0.0004, 90)
        longitude = (longitude + self.randint(-5, 5) * longitude_step + 180) % 360 - 180
        return {
            "latitude": self.sometimes(0.04, EDGE_CASE_NUMBERS, f"{latitude:.6f}"),
            "longitude": self.sometimes(0.04, EDGE_CASE_NUMBERS, f" {longitude:.6f}"),
        }

    def record(self, key: str) -> dict:
        created_at = self.sometimes(0.5, [self.instant(69, 3)], self.instant(-3, 95))
        hours_to_close = self.choice([-1.5, -1, -0.5, 0, 0.5, 6, 24, 240, 720])
        closed_at = self.sometimes(
            0.4, [None], created_at + timedelta(hours=hours_to_close)
        )
        due_at = self.sometimes(
            0.3, [None], created_at + timedelta(days=self.choice([-1, 0, 1, 10, 30]))
        )
        street_number = self.sometimes(0.35, [0], self.randrange(60))
        address_variants = [None, f"{street_number} main st ", ""]
        return {
            **dict.fromkeys(SOURCE_FIELDS),
            **{
                name: self.sometimes(0.07, edge_cases, self.choice(typical_values))
                for name, (typical_values, edge_cases) in TEXT_VALUES_BY_COLUMN.items()
            },
            **self.point(street_number),
            "unique_key": key,
            "created_date": self.time_text(created_at),
            "closed_date": self.time_text(closed_at),
            "due_date": self.time_text(due_at),
            "incident_address": self.sometimes(
                0.08, address_variants, f"{street_number} MAIN ST"
            ),
        }

    def revised(self, record: dict) -> dict:
        new_record = self.record(record["unique_key"])
        updated_fields = self.sample(SOURCE_FIELDS, self.choice([0, 0, 1, 6]))
        return {
            name: (new_record if name in updated_fields else record)[name]
            for name in SOURCE_FIELDS
        }

    def raw_requests(self) -> list[dict]:
        """Generate skewed raw requests, with about a third of the rows on request 0."""
        rows = []
        for key in [*map(str, range(500)), "", " 1", "01"]:
            record = self.record(key)
            loaded_at = self.instant(0, 90)
            for _ in range(600 if key == "0" else self.randint(1, 4)):
                row = {**record, "_loaded_at": loaded_at}
                if loaded_at.date() >= date(2026, 3, 12):
                    row |= self.sometimes(0.1, CONFLICTING_ATTRIBUTES, {})
                rows += [row] * self.sometimes(0.1, [2, 3], 1)
                record = self.revised(record)
                loaded_at = self.sometimes(0.25, [loaded_at], self.instant(0, 90))
        return self.sample(rows, len(rows))

    def portal_requests(self, raw_rows: list[dict]) -> list[dict]:
        latest_by_key = {
            row["unique_key"]: row
            for row in sorted(raw_rows, key=lambda row: row["_loaded_at"])
        }
        sampled_rows = [
            self.revised(row) for row in latest_by_key.values() if self.random() < 0.8
        ]
        return sampled_rows + [self.record(str(key)) for key in range(500, 560)]

    def body(self, records: list[dict]) -> str | None:
        overrides = [
            {"unique_key": None},
            {"unique_key": 7, "latitude": 38.25, "city": True},
            {"landmark": {"a": [1, None]}, "borough": []},
            {"Status": "x", "nested": {"unique_key": "1"}, "dotted.name": None},
        ]
        items = [
            {name: value for name, value in record.items() if value is not None}
            | self.sometimes(0.15, overrides, {})
            for record in records
        ]
        payload = json.dumps(
            items, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        malformed = [
            None,
            "",
            "null",
            "<html>",
            payload[:-1],
            f"{payload} x",
            f"{payload},[]",
            f"[{payload}]",
        ]
        malformed += [
            '{"unique_key": "1"}',
            '[{"unique_key": "1"}, 2]',
            "[null]",
            '[""]',
            "[{}]",
        ]
        return self.sometimes(
            0.2, [*malformed, "[{'unique_key': '1'}]", '""'], f" {payload}\n"
        )

    def api_pages(self, portal_rows: list[dict]) -> list[dict]:
        pages = []
        for page_id in range(400):
            limit = self.sometimes(0.1, [1, 4], 2)
            page = {
                "page_id": page_id,
                "pull_id": self.sometimes(0.33, [0], self.randrange(80)),
                "page_offset": self.choice([0, 0, 2, 2, 3, 4, 6]),
                "page_limit": limit,
                "attempt": self.randint(1, 3),
                "http_status": self.sometimes(0.15, [None, 204, 503], 200),
                "fetched_at": self.instant(90, 7),
                "body": self.body(
                    self.sample(portal_rows, self.sometimes(0.3, [0, 1], limit))
                ),
            }
            pages += [page] * (200 if page_id == 0 else self.sometimes(0.1, [2, 3], 1))
        return self.sample(pages, len(pages))

    def status_history(self) -> list[dict]:
        """Generate skewed history: request 0 has about a third of the rows and every defect type."""
        rows = []
        for key in range(0, 600, 2):
            num_versions = 2000 if key == 0 else self.randint(1, 5)
            start_times = sorted({self.instant(-96, 99) for _ in range(num_versions)})
            for start, next_start in zip(
                start_times, [*start_times[1:], None], strict=True
            ):
                invalid_end_times = [None, start, self.instant(-96, 99)]
                row = {
                    "unique_key": str(key),
                    "status": self.choice(
                        [
                            *TEXT_VALUES_BY_COLUMN["status"][0],
                            *TEXT_VALUES_BY_COLUMN["status"][1],
                        ]
                    ),
                    "created_at": self.choice([None, start]),
                    "_loaded_at": start,
                    "status_key": f"{key} {start}",
                    "valid_from": start,
                    "valid_to": self.sometimes(0.4, invalid_end_times, next_start),
                }
                rows += [row] * self.sometimes(0.1, [2], 1)
        return self.sample(rows, len(rows))

    def load_runs(self) -> list[dict]:
        start_times = [self.instant(2, 80) for _ in range(25)]
        return [
            {
                "run_id": run_id,
                "run_kind": "daily",
                "since_date": start.date(),
                "started_at": start,
                "snapshot_at": self.sometimes(0.2, [None], start + timedelta(hours=6)),
            }
            for run_id, start in enumerate([*start_times, *start_times[:4]])
        ]
