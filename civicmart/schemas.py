"""Explicit schemas for the input tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Source fields of a service request, in raw-table order. All are ingested as strings.
SOURCE_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "address_type",
    "intersection_street_1",
    "intersection_street_2",
    "location_type",
    "incident_zip",
    "incident_address",
    "landmark",
    "city",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "council_district",
    "borough",
    "latitude",
    "longitude",
)
VALUE_FIELDS = SOURCE_FIELDS[1:]

# The natural keys of the dimensions.
AGENCY = ("agency",)
COMPLAINT = ("complaint_type", "descriptor")
LOCATION = ("borough", "incident_zip", "incident_address")
JOIN_FIELDS = (*AGENCY, *COMPLAINT, *LOCATION)


def _build_struct_type(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SOURCE_COLUMNS = dict.fromkeys(SOURCE_FIELDS, StringType())

SOURCE_RECORD = _build_struct_type(**_SOURCE_COLUMNS)

RAW_REQUESTS = _build_struct_type(**_SOURCE_COLUMNS, _loaded_at=TimestampType())

PORTAL_REQUESTS = _build_struct_type(
    **_SOURCE_COLUMNS,
    intake_channel=StringType(),
    geo_point=_build_struct_type(
        kind=StringType(), coordinates=ArrayType(DoubleType())
    ),
)

API_PAGES = _build_struct_type(
    page_id=LongType(),
    pull_id=LongType(),
    page_offset=LongType(),
    page_limit=IntegerType(),
    attempt=IntegerType(),
    http_status=IntegerType(),
    fetched_at=TimestampType(),
    body=StringType(),
)

STATUS_HISTORY = _build_struct_type(
    unique_key=StringType(),
    status=StringType(),
    created_at=TimestampType(),
    _loaded_at=TimestampType(),
    status_key=StringType(),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
)

LOAD_RUNS = _build_struct_type(
    run_id=LongType(),
    run_kind=StringType(),
    since_date=DateType(),
    started_at=TimestampType(),
    snapshot_at=TimestampType(),
)

COMPLAINT_CATEGORIES = _build_struct_type(
    complaint_type=StringType(), category=StringType()
)
