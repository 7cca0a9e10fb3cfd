"""Parsing and validation of JSON pages, each a single document holding an array of records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from civicmart.functions import ColumnOrName
from civicmart.schemas import SOURCE_RECORD

HTTP_OK = 200
# Number of records requested per page.
PAGE_SIZE = 3000
# Minimal record schema needed to validate a page.
KEY_ONLY_SCHEMA = StructType([SOURCE_RECORD["unique_key"]])

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of page 7c1e52b09d4f"
_NUMBER_SENTINEL = "n7c1e52b09d4f"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# From the end of the last match, capture the text up to the next unquoted number, then the number.
_NEXT_NUMBER = (
    rf'\G((?:[^"0-9-]++|"{_STRING_CONTENT}")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"
)


def with_records(
    pages: DataFrame, body: ColumnOrName = "body", record: StructType = SOURCE_RECORD
) -> DataFrame:
    """Add ``records``, which is null unless the body is exactly one JSON array of objects.

    Unknown fields are dropped, and non-string values become their JSON text. The parser would
    normalize numbers (40.70 to 40.7), so they are parsed as sentinel-prefixed strings.
    """

    def restore_numbers_sql(name: str) -> str:
        sentinel_pattern = f'"{_NUMBER_SENTINEL}([^"]*)"|^{_NUMBER_SENTINEL}'
        untagged = f"regexp_replace(item.{name}, '{sentinel_pattern}', '$1')"
        return f"if(contains(item.{name}, '{_NUMBER_SENTINEL}'), {untagged}, item.{name}) AS {name}"

    tagged_body = F.regexp_replace(body, _NEXT_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')
    restored = f"transform(records, item -> struct({', '.join(map(restore_numbers_sql, record.names))}))"
    return _parse_json_array(pages, tagged_body, record).withColumn(
        "records", F.expr(restored)
    )


def with_field_types(pages: DataFrame) -> DataFrame:
    """Like ``with_records``, but each record is a set of (``field_name``, ``json_type``) pairs."""
    # Prefix every string and key with a letter so a value's first character identifies its type.
    tagged_body = F.regexp_replace("body", f'"({_STRING_CONTENT})"', '"s$1"')
    json_type = """decode(left(field.value, 1), NULL, 'null', 's', 'string', '{', 'object',
        '[', 'array', 't', 'boolean', 'f', 'boolean', 'number')"""
    fields = F.expr(
        "transform(records, item -> array_distinct(transform(map_entries(item), "
        f"field -> struct(substr(field.key, 2) AS field_name, {json_type} AS json_type))))"
    )
    parsed = _parse_json_array(pages, tagged_body, MapType(StringType(), StringType()))
    return parsed.withColumn("records", fields)


def _parse_json_array(pages: DataFrame, body: Column, record: DataType) -> DataFrame:
    """Parse the body into ``records``, which is null unless the body is an array of objects.

    On its own, ``from_json`` accepts a single object as an array and ignores content after the
    first value. The body is therefore wrapped in a two-element array that ends with a sentinel,
    which the parser reaches only if the body is a complete array.
    """
    wrapped = F.concat(
        F.lit("["), body, F.lit(f',[{{"unique_key":"{_END_SENTINEL}"}}]]')
    )
    parsed = F.from_json(wrapped, ArrayType(ArrayType(record)), _STRICT_JSON_OPTIONS)
    is_valid = F.expr(
        f"size(_items) = 2 AND string(get(get(_items, 1), 0)['unique_key']) = '{_END_SENTINEL}' "
        "AND forall(get(_items, 0), item -> item IS NOT NULL)"
    )
    # explode() acts as an optimizer barrier, so downstream filters do not each reparse the body.
    items = pages.withColumn("_items", F.explode(F.array(parsed)))
    return items.withColumn("records", F.when(is_valid, F.get("_items", 0))).drop(
        "_items"
    )


def validate_pages(pages: DataFrame, record: StructType = SOURCE_RECORD) -> DataFrame:
    """Deduplicate pages by ``page_id`` and add ``records`` and a rejection ``reason``, if any.

    Validation is all-or-nothing: one record without a key rejects the entire page.
    """
    reason = F.expr(f"""CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status != {HTTP_OK} THEN 'http_error'
            WHEN records IS NULL THEN 'not_an_array_of_objects'
            WHEN exists(records, item -> item.unique_key IS NULL) THEN 'missing_unique_key'
        END""")
    parsed = with_records(pages.dropDuplicates(["page_id"]), record=record)
    return parsed.withColumn("reason", reason)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one raw page.

    The page ID is a hash of the file path. Empty files get an empty body and null ``fetched_at``.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    pages = files.select(
        F.col("_metadata.file_path").alias("page_file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
    empty_pages = _list_empty_files(spark, folder).withColumn("body", F.lit(""))
    return pages.unionByName(empty_pages, allowMissingColumns=True).select(
        F.xxhash64("page_file").alias("page_id"),
        "page_file",
        F.lit(HTTP_OK).alias("http_status"),
        "fetched_at",
        "body",
    )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find empty files, which Spark lists but skips when scanning. No file is opened."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    listed = spark.createDataFrame(
        pa.table({"path": pa.array(files.inputFiles(), pa.string())})
    )

    def normalize(path_col: str) -> Column:
        return F.regexp_replace(path_col, "^([^/]*:)///", "$1/").alias("page_file")

    return listed.select(normalize("path")).subtract(
        files.select(normalize("_metadata.file_path"))
    )
