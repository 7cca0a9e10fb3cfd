"""The warehouse's models as DataFrame plans: staging, dimensions, facts and the dashboard view."""

# Published table and view names.
STAGING = "stg_requests"
DIMENSIONS = ("dim_agency", "dim_complaint_type", "dim_location", "dim_date")
FACT = "fct_service_requests"
MARTS = (*DIMENSIONS, FACT)

KEY_COLUMNS = {
    STAGING: "unique_key",
    "dim_agency": "agency_key",
    "dim_complaint_type": "complaint_type_key",
    "dim_location": "location_key",
    "dim_date": "date_key",
    FACT: "service_request_key",
}
