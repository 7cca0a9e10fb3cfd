"""Input tables for the named queries, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicmart import schemas
from civicmart.session import use_utc

MAX_FILES_PER_BATCH = 10_000

INPUT_SCHEMAS = {
    "raw_requests": schemas.RAW_REQUESTS,
    "portal_requests": schemas.PORTAL_REQUESTS,
    "api_pages": schemas.API_PAGES,
    "status_history": schemas.STATUS_HISTORY,
    "load_runs": schemas.LOAD_RUNS,
    "complaint_categories": schemas.COMPLAINT_CATEGORIES,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the file or folder path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log, which has one row per request per load."""
    return read_input(spark, data_dir, "raw_requests")


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path``, reading at most ``max_files`` per micro-batch."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    return reader.parquet(path, recursiveFileLookup=True)
