"""Declarative data quality tests: unique, not null, non-negative and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.operators.frames import union_all
from civicmart.operators.skew import lookup_join

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"
NON_NEGATIVE = "non_negative"

# Row-level tests, mapped to the SQL predicate that matches a failing value.
_ROW_FAILURE_PREDICATES = {NOT_NULL: "IS NULL", NON_NEGATIVE: "< 0"}


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values with their ``count``."""
    return df.filter(F.isnotnull(column)).groupBy(column).count().filter("count > 1")


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where the column is null."""
    return df.filter(F.isnull(column))


def find_orphan_rows(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    return lookup_join(
        child.dropna(subset=list(key)), parent.select(*key), key, "left_anti"
    )


@dataclass(frozen=True)
class KeyTest:
    """A single-column test. Relationship tests reference the parent column of the same name."""

    model: str
    column: str
    kind: str
    parent: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in (UNIQUE, RELATIONSHIPS, *_ROW_FAILURE_PREDICATES):
            raise ValueError(f"Unknown kind of test: {self.kind}")
        if (self.kind == RELATIONSHIPS) != (self.parent is not None):
            raise ValueError("Relationship tests, and only those, name a parent")

    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per violation of this test."""
        df = tables[self.model]
        if self.kind == UNIQUE:
            return repeated_values(df, self.column)
        if self.kind == NOT_NULL:
            return find_null_rows(df, self.column)
        if self.kind == NON_NEGATIVE:
            return df.filter(F.col(self.column) < 0)
        return find_orphan_rows(df, tables[self.parent], [self.column])


class KeyTestResult(NamedTuple):
    """A test and its failure count."""

    test: KeyTest
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0


def run_tests(
    tables: Mapping[str, DataFrame], tests: Sequence[KeyTest]
) -> list[KeyTestResult]:
    """Count the failures of all tests in one job that scans each table once.

    Each table emits the values under test, and a single aggregation counts them. Values are
    pre-aggregated before the shuffle, so a skewed foreign key adds no cost.
    """
    if not tests:
        return []
    exprs_by_model: dict[str, list[str]] = {}
    for test_id, test in enumerate(tests):
        exprs_by_model.setdefault(test.model, []).append(
            _test_observation_sql(test_id, test, in_parent=False)
        )
        if test.parent:
            exprs_by_model.setdefault(test.parent, []).append(
                _test_observation_sql(test_id, test, in_parent=True)
            )

    observations = union_all(
        tables[model].selectExpr(f"inline(array({', '.join(structs)}))")
        for model, structs in exprs_by_model.items()
    )
    counts = (
        observations.filter("value IS NOT NULL")
        .groupBy("test", "value")
        .agg(
            F.expr("count_if(NOT in_parent) AS rows"),
            F.expr("any(in_parent) AS has_parent"),
        )
        .groupBy("test")
        .agg(
            F.expr("count_if(rows > 1) AS repeated_values"),
            F.expr("sum(if(has_parent, 0, rows)) AS rows_without_parent"),
        )
    )
    failures = {
        row.test: (
            row.repeated_values
            if tests[row.test].kind == UNIQUE
            else row.rows_without_parent
        )
        for row in counts.collect()
    }
    return [
        KeyTestResult(test, failures.get(test_id, 0))
        for test_id, test in enumerate(tests)
    ]


def _test_observation_sql(test_id: int, test: KeyTest, in_parent: bool) -> str:
    """Build the SQL struct that each row emits for a test. Null values are ignored downstream.

    Row-level tests emit a value only for failing rows. These never match a parent, so they are
    counted the same way as orphan rows.
    """
    column = f"`{test.column}`"
    predicate = _ROW_FAILURE_PREDICATES.get(test.kind)
    value = f"if({column} {predicate}, '', NULL)" if predicate else f"string({column})"
    return f"struct({test_id} AS test, {value} AS value, {in_parent} AS in_parent)"
