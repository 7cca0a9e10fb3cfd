"""Load each landed page into the raw table atomically and exactly once."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.ingest import RAW_TABLE
from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint
from civicmart.sources.pages import read_page_files, validate_pages
from civicmart.sources.portal import LoadError
from civicmart.sources.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_pages"
LEDGER_TABLE = "loaded_pages"


def load_pages(
    pages: DataFrame | str,
    warehouse: Warehouse,
    strict: bool = False,
    label: str | None = None,
) -> None:
    """Append records from valid pages to the raw table and quarantine invalid pages.

    ``pages`` is a DataFrame of responses or a directory of page files. A record's load time is
    its page's fetch time. Pages processed by an earlier call are skipped, even if that call was
    interrupted; a rejected page is revalidated if its content has changed.

    With ``strict``, a rejected page raises ``LoadError`` before anything is written.
    """
    if isinstance(pages, str):
        pages = read_page_files(warehouse.spark, pages)
    label = label or uuid.uuid4().hex
    if warehouse.table(RAW_TABLE).has(label):
        return
    pages = _exclude_processed_pages(pages, warehouse)

    # Parse once and checkpoint. Only rejected pages keep their body, to avoid storing data twice.
    validated_df = validate_pages(pages).withColumn(
        "body", F.expr("if(reason IS NULL, NULL, body)")
    )
    validated_df = checkpoint(validated_df)
    accepted_df = validated_df.filter("reason IS NULL")
    rejected_df = validated_df.filter("reason IS NOT NULL")
    if strict and (page := rejected_df.select("page_id", "reason").first()):
        raise LoadError(f"Page {page.page_id} was rejected: {page.reason}")

    appends_by_table = {
        QUARANTINE_TABLE: rejected_df.drop("records"),
        LEDGER_TABLE: accepted_df.select("page_id", F.lit(label).alias("load")),
        RAW_TABLE: accepted_df.select(
            F.inline("records"), F.col("fetched_at").alias("_loaded_at")
        ),
    }
    warehouse.append_in_order(appends_by_table, label)


def _exclude_processed_pages(pages_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter out pages already loaded into the raw table or quarantined with the same content.

    The ledger is published just before the raw table, so a ledger entry is ignored until its
    records are published too.
    """
    quarantine_table, ledger_table, raw_table = map(
        warehouse.table, (QUARANTINE_TABLE, LEDGER_TABLE, RAW_TABLE)
    )
    if ledger_table.exists():
        uncommitted_labels = set(ledger_table.labels()) - set(raw_table.labels())
        loaded_df = ledger_table.read().filter(~F.col("load").isin(*uncommitted_labels))
        pages_df = lookup_join(
            pages_df, loaded_df.select("page_id"), ["page_id"], "left_anti"
        )
    if quarantine_table.exists():
        content_hash = F.xxhash64("body").alias("_content")
        rejected_df = quarantine_table.read().select("page_id", content_hash)
        pages_df = lookup_join(
            pages_df.select("*", content_hash),
            rejected_df,
            rejected_df.columns,
            "left_anti",
        )
    return pages_df.drop("_content")
