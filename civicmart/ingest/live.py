"""Fetch pages in parallel from the publisher's HTTP API into a landing table."""

import hashlib
import secrets
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmart.ingest.audits import audit_pulls
from civicmart.operators.ranking import max_row_per_group
from civicmart.schemas import API_PAGES
from civicmart.sources import http_client
from civicmart.sources.pages import KEY_ONLY_SCHEMA, PAGE_SIZE, validate_pages
from civicmart.sources.portal import CreationWindow, LoadError
from civicmart.sources.warehouse import Table

LANDING_TABLE = "api_pages"

_RESPONSE_SCHEMA = StructType(
    [field for field in API_PAGES if field.name not in ("page_id", "pull_id")]
)

# Serialize the client module with the task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(http_client)


@dataclass(frozen=True)
class HttpPortal:
    """Live API source. Every response, including failed attempts, is landed before parsing.

    Requests are made only during the write to the landing table. If an executor is lost, its lane
    (one parallel fetch task) is retried and Spark commits the output of only one attempt.
    """

    client: http_client.PortalClient
    landing: Table

    def pull(
        self,
        window: CreationWindow,
        page_size: int = PAGE_SIZE,
        name: str | None = None,
    ) -> DataFrame:
        """Write one pull's responses to the landing table and return them.

        If the pull was already started under ``name``, each lane resumes at its first missing page.
        """
        client = self.client
        start = window.start
        end = window.end
        arrow_schema = to_arrow_schema(_RESPONSE_SCHEMA)

        def fetch_pages(batches):
            import pyarrow as pa

            for batch in batches:
                for lane in batch["id"].to_pylist():
                    for response in client.read_lane(
                        start_pages[lane], start, end, page_size
                    ):
                        yield pa.RecordBatch.from_pylist([response], arrow_schema)

        pull_key = f"{name or secrets.token_hex()} {window} {page_size}".encode()
        pull_id = int.from_bytes(hashlib.sha256(pull_key).digest()[:8]) >> 1
        prior_attempts = sum(
            label.startswith(f"pull-{pull_id}.") for label in self.landing.labels()
        )
        start_pages = (
            self._first_missing(pull_id, page_size)
            if prior_attempts
            else range(client.lanes)
        )
        lanes_df = self.landing.spark.range(client.lanes, numPartitions=client.lanes)
        responses_df = (
            lanes_df.mapInArrow(fetch_pages, _RESPONSE_SCHEMA)
            .withColumn("pull_id", F.lit(pull_id).cast("long"))
            .withColumn(
                "page_id",
                F.xxhash64("pull_id", "page_offset", "attempt", F.lit(prior_attempts)),
            )
        )
        self.landing.append(
            responses_df.select(*API_PAGES.names), f"pull-{pull_id}.{prior_attempts}"
        )
        return self._responses(pull_id)

    def pages(
        self, window: CreationWindow, page_size: int, name: str | None = None
    ) -> DataFrame:
        """Run a pull and return its accepted pages.

        Raises ``LoadError`` if a page is missing or the last page was never reached.
        """
        responses_df = self.pull(window, page_size, name)
        audit = audit_pulls(responses_df).first()
        if not audit.is_complete:
            raise LoadError(
                f"Pull {audit.pull_id} of {window} is incomplete: "
                f"{audit.failed} responses failed and {audit.rejected} were rejected"
            )
        # Deduplicate by offset: a lane that resumes at a rejected page refetches the later pages.
        latest_df = max_row_per_group(
            _select_accepted_pages(responses_df),
            ["page_offset"],
            ["fetched_at", "page_id"],
        )
        return validate_pages(responses_df.join(latest_df, "page_id", "left_semi"))

    def _responses(self, pull_id: int) -> DataFrame:
        return self.landing.read().where(F.col("pull_id") == pull_id)

    def _first_missing(self, pull_id: int, page_size: int) -> dict[int, int]:
        """Map each lane to the number of its first page that has not been accepted."""
        num_lanes = self.client.lanes
        accepted_df = _select_accepted_pages(self._responses(pull_id)).selectExpr(
            f"page_offset div {page_size} id"
        )
        expected_df = self.landing.spark.range(num_lanes).union(
            accepted_df.select(F.col("id") + num_lanes)
        )
        return dict(
            expected_df.subtract(accepted_df)
            .groupBy(F.col("id") % num_lanes)
            .min("id")
            .collect()
        )


def _select_accepted_pages(responses_df: DataFrame) -> DataFrame:
    accepted_df = validate_pages(responses_df, KEY_ONLY_SCHEMA).where("reason IS NULL")
    return accepted_df.select("page_id", "page_offset", "fetched_at")
