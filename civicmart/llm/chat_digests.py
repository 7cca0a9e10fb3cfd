"""Checksums of formatted conversations, for reconciling a training set with its source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from civicmart.llm.chat_template import extract_loss_texts, parse_turns


def digest_chats(chats: DataFrame) -> DataFrame:
    """Compute checksums per conversation, using only ``formatted`` and ``loss_spans``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Rows with a
    non-null ``part`` are combined by ``conv_id`` in ``part`` order.
    """
    turns = parse_turns(F.col("formatted"))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = chats.select(
        "conv_id",
        "part",
        lines.alias("lines"),
        F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    unsplit_digests = parsed.where("part IS NULL").selectExpr(
        "conv_id",
        "bigint(size(lines)) AS n_turns",
        "sha2(array_join(lines, ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
    arrow_schema = to_arrow_schema(unsplit_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            yield pa.record_batch(
                [[value] for value in (conv_id, *_compute_digest(parts))], arrow_schema
            )

    # SHA-256 is sequential, so stream the parts through it in order instead of collecting them.
    parts = parsed.where("part IS NOT NULL").repartition("conv_id")
    return unsplit_digests.union(
        parts.sortWithinPartitions("conv_id", "part").mapInArrow(
            digest_partition, unsplit_digests.schema
        )
    )


def _compute_digest(parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update("".join(part["lines"]).encode())
        loss_hash.update(part["loss"].encode())
        n_turns += len(part["lines"])
        loss_chars += len(part["loss"])
        formatted_chars += part["formatted_chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
