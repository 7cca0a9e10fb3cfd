"""Validation rules for staged requests: accepted values, formats, ranges and consistency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions.rows import matching_labels
from civicmart.functions.text import ZIP_PATTERN

# Maps each rule name to a SQL predicate that matches violations. A null result is not a violation.
REQUEST_RULES = {
    "status_unknown": "status NOT IN ('Open', 'Assigned', 'In Progress', 'Pending', 'Closed')",
    "zip_format": f"incident_zip NOT RLIKE r'{ZIP_PATTERN}'",
    "coordinates_range": (
        "abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)"
    ),
    "coordinates_half": "(latitude IS NULL) != (longitude IS NULL)",
    "closed_before_created": "closed_at < created_at",
    "due_before_created": "due_at < created_at",
    "closed_without_time": "status = 'Closed' AND closed_at IS NULL",
}


def find_rule_violations(
    staged: DataFrame, rules: Mapping[str, str] = REQUEST_RULES
) -> DataFrame:
    """Return one row per request and violated rule, using a single scan."""
    violated_rules = matching_labels(
        {name: F.expr(condition) for name, condition in rules.items()}
    )
    return staged.select("unique_key", F.explode(violated_rules).alias("rule_name"))
