"""Helpers for building small test DataFrames. All requests here are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmart.functions.times import HOUR
from civicmart.operators.skew import BROADCAST_THRESHOLD_BYTES, HOT_KEY_ROWS
from civicmart.schemas import RAW_REQUESTS, STATUS_HISTORY
from tests.comparison import assert_same_table

LARGE_DATA_SETTINGS = {
    HOT_KEY_ROWS.name: "5",
    BROADCAST_THRESHOLD_BYTES.name: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


LOAD_1, LOAD_2, LOAD_3 = (parse_utc(f"2026-03-{day}T06:00") for day in (13, 14, 15))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    tuples = (tuple(record.values()) for record in records)
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def make_raw_request(
    key: object, loaded_at: datetime = LOAD_1, **overrides: str | None
) -> dict:
    """Build a raw row for a complete, open request, applying any field overrides."""
    return {
        "unique_key": None if key is None else str(key),
        "created_date": "2026-03-12T10:59:00.000",
        "agency": "CPW",
        "agency_name": "CPW Dept",
        "complaint_type": "Noise",
        "descriptor": "Party",
        "borough": "BRELLOW",
        "incident_zip": "20040",
        "incident_address": "1 A ST",
        "latitude": "40.1",
        "status": "Open",
        "_loaded_at": loaded_at,
        **overrides,
    }


def create_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, RAW_REQUESTS, rows)


def create_history_df(spark: SparkSession, versions: Iterable[tuple]) -> DataFrame:
    """Create a status history DataFrame from (key, start_hour, end_hour, status) tuples.

    Hours are offsets from ``LOAD_1``. ``end_hour`` is None for an open-ended version.
    """
    rows = [
        {
            "unique_key": key,
            "status": status,
            "_loaded_at": LOAD_1,
            "status_key": f"{key}-{start_hour}",
            "valid_from": LOAD_1 + start_hour * HOUR,
            "valid_to": None if end_hour is None else LOAD_1 + end_hour * HOUR,
        }
        for key, start_hour, end_hour, status in versions
    ]
    return create_df(spark, STATUS_HISTORY, rows)


_HEAT_FIELDS = {
    "agency": "HSB",
    "agency_name": "HSB Dept",
    "complaint_type": "Heat",
    "borough": "ASHVENNE",
    "incident_address": "2 B AVE",
}
_POTHOLE_FIELDS = {
    "agency": "RBW",
    "agency_name": "RBW Dept",
    "complaint_type": "Street",
    "descriptor": "Pothole",
    "borough": "CORVANE",
    "incident_zip": "20080",
    "incident_address": "3 C RD",
}
_NO_ZIP_FIELDS = {
    **_HEAT_FIELDS,
    "descriptor": "No Heat",
    "incident_zip": None,
    "latitude": "40.8",
}
_REOPENED_FIELDS = {
    **_POTHOLE_FIELDS,
    "created_date": "2026-03-13T01:00:00.000",
    "latitude": "40.7",
}
_QUICKLY_CLOSED_FIELDS = {
    **_POTHOLE_FIELDS,
    "created_date": "2026-03-14T02:00:00.000",
    "closed_date": "2026-03-14T02:30:00.000",
    "latitude": None,
    "status": "Pending",
}

# Seven requests across three loads, small enough to compute every model's output by hand.
THREE_LOAD_REQUESTS = [
    make_raw_request(1),
    make_raw_request(1, LOAD_2, closed_date="2026-03-13T11:01:00.000", status="Closed"),
    make_raw_request(
        2,
        created_date="2026-03-12T12:00:00.000",
        closed_date="2026-03-12T10:30:00.000",
        latitude="40.2",
        status="Closed",
    ),
    make_raw_request(
        3, **_HEAT_FIELDS, descriptor=None, incident_zip="20000", latitude=None
    ),
    make_raw_request(4, **_NO_ZIP_FIELDS, status=None),
    make_raw_request(4, LOAD_2, **_NO_ZIP_FIELDS),
    make_raw_request(5, **_REOPENED_FIELDS),
    make_raw_request(
        5,
        LOAD_2,
        **_REOPENED_FIELDS,
        closed_date="2026-03-13T09:00:00.000",
        status="Closed",
    ),
    make_raw_request(5, LOAD_3, **_REOPENED_FIELDS),
    make_raw_request(6, LOAD_2, **_QUICKLY_CLOSED_FIELDS),
    make_raw_request(6, LOAD_3, **_QUICKLY_CLOSED_FIELDS),
    make_raw_request(7, created_date="2030-01-01T00:00:00.000"),
]
