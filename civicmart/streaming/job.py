"""Base class for streaming jobs, with checkpointing, idempotent batch writes and table replay."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicmart.session import checkpoint, create_scratch_folder
from civicmart.sources.inputs import read_folder_stream
from civicmart.sources.warehouse import Table, Warehouse


class StreamJob(ABC):
    """Incrementally update the warehouse table ``name`` from a stream.

    Spark retries the last micro-batch after a failure. Writes are tagged with the batch label, so
    a retry skips those already published. The checkpoint is stored in the warehouse because the
    labels are only valid for that checkpoint.
    """

    name: str
    # Input columns to select from the stream.
    columns: Sequence[str] = ("*",)
    # Whether ``prepare`` aggregates, in which case each batch contains the updated groups.
    is_stateful = False

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table: Table = warehouse.table(self.name)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the prepared stream."""

    def result(self) -> DataFrame:
        """Return the output the job has published so far."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if unset, until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream.select(*self.columns))
            .writeStream.foreachBatch(self._on_batch)
            .outputMode("update" if self.is_stateful else "append")
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_checkpoints/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def replay(self, df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay a stored table through a new job and return the result.

        Rows are split round-robin into ``num_batches`` batches, so they arrive out of order. The
        job stops after each batch and restarts from its checkpoint.
        """
        spark = self.warehouse.spark
        df = df.select(*self.columns)
        scratch_dir = create_scratch_folder(spark)
        staging_dir = scratch_dir / "dealt"
        input_dir = (scratch_dir / "inbox").make()
        batched_df = df.withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        batched_df.write.partitionBy("delivery").parquet(staging_dir.path)
        for batch_index in range(num_batches):
            batch_dir = staging_dir / f"delivery={batch_index}"
            if not batch_dir.exists():
                df.limit(0).write.parquet(batch_dir.path)
            batch_dir.rename(input_dir / str(batch_index))
            stream = read_folder_stream(spark, f"{input_dir.path}/*", df.schema)
            self.start(stream).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating a batch commits its state, so even a retry must be evaluated exactly once.
        self.apply(
            checkpoint(batch) if self.is_stateful else batch,
            f"{self.name}-batch-{batch_id}",
        )
