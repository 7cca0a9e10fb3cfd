"""Archive the source as ordered JSON pages so that a pull can be replayed later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmart.operators.paging import group_into_pages, get_page, with_position
from civicmart.schemas import SOURCE_FIELDS, SOURCE_RECORD
from civicmart.sources.pages import PAGE_SIZE, with_records
from civicmart.sources.portal import conform_to_source_schema


def export_pages(
    source_df: DataFrame, archive_dir: str, page_size: int = PAGE_SIZE
) -> None:
    """Write each page as one JSON array, in a file under ``page_offset=N`` in a new folder."""
    pages_df = group_into_pages(
        with_position(conform_to_source_schema(source_df), _page_sort_order()),
        SOURCE_FIELDS,
        page_size,
    )
    body = F.to_json("records", {"ignoreNullFields": "false"})
    pages_df.select("page_offset", body).write.partitionBy("page_offset").text(
        archive_dir
    )


def read_archive(
    spark: SparkSession, archive_dir: str, record_schema: StructType = SOURCE_RECORD
) -> DataFrame:
    """Read archived records with their ``page_offset``, ``page_position`` and ``page_records``.

    Positions are 1-based. A corrupt page fails the read.
    """
    offset = F.regexp_extract(
        "_metadata.file_path", r"/page_offset=(\d+)/[^/]+$", 1
    ).cast("long")
    files_df = spark.read.text(archive_dir, recursiveFileLookup=True).withColumn(
        "page_offset", offset
    )
    corrupt_page_error = F.raise_error(
        F.format_string("The archived page at %d is damaged", "page_offset")
    )
    pages_df = with_records(files_df, "value", record_schema)
    pages_df = pages_df.withColumn("records", F.coalesce("records", corrupt_page_error))
    exploded_df = pages_df.select(
        "page_offset", F.size("records").alias("size"), F.posexplode("records")
    )
    return exploded_df.selectExpr(
        "col.*",
        "page_offset",
        "pos + 1L AS page_position",
        "bigint(size) AS page_records",
    )


def get_source_page(
    source_df: DataFrame, offset: int, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of records, with their ``position`` in the full source."""
    return get_page(
        conform_to_source_schema(source_df), _page_sort_order(), limit, offset
    )


def _page_sort_order() -> list:
    return [F.asc_nulls_last("created_date"), F.asc("unique_key")]
