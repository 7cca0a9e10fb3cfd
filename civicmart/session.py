"""Spark session settings, shared scratch space and concurrent job submission."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from civicmart.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 encoding has no statistics, which prevents data skipping on load time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state holds a row per request, which outgrows the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class IntSetting(NamedTuple):
    """An integer library setting read from the Spark session config."""

    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("civicmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC: source timestamps are naive and reports use UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return os.path.join(tempfile.gettempdir(), "civicmart")


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"civicmart-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss.

    Checkpoint files are deleted when the application exits, regardless of session settings.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark).path)
    result = rows.checkpoint()
    Folder(
        spark, result._jdf.logicalPlan().rdd().getCheckpointFile().get()
    ).remove_at_exit()
    return result


def stored(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark).path}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently on a few independent items and wait for all results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
