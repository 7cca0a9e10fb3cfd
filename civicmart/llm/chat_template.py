r"""Format conversations as training text with a loss mask, and parse them back into turns.

A turn is formatted as ``### role``, a newline, the text, ``</turn>`` and a newline. In roles and
texts, a backslash is escaped as ``\b``, ``###`` as ``\h`` and ``</turn>`` as ``\e``; in roles, a
newline is also escaped as ``\n``. Content therefore cannot inject a turn delimiter, and every
conversation round-trips exactly.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm import arrays
from civicmart.llm.documents import pack_row_struct, unpack_row_struct

OPENING, CLOSING = "### ", "</turn>\n"
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", r"\n"))


def format_chats(
    chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Add or replace the ``formatted`` and ``loss_spans`` columns, derived from ``turns``.

    Spans cover the escaped text of each turn whose role is in ``trained_roles``, as zero-based code
    point offsets ``start`` and ``end`` (exclusive). Empty ``turns`` produce an empty string, and
    null ``turns`` produce null.
    """

    def format_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(OPENING), _escape(turn["role"], ROLE_ESCAPES), F.lit("\n")
        )
        return F.array(header, _escape(turn["text"], TEXT_ESCAPES), F.lit(CLOSING))

    def build_loss_span(turn: Column, index: Column) -> Column:
        start = F.col("ends")[3 * index]
        end = F.col("ends")[3 * index + 1]
        is_trained_role = turn["role"].isin(*trained_roles)
        return F.when(is_trained_role, F.struct(start.alias("start"), end.alias("end")))

    segments = F.flatten(F.transform("turns", format_turn))
    rows = pack_row_struct(chats, turns=F.col("turns"), pieces=segments)
    lengths = F.transform("pieces", lambda segment: F.length(segment))
    rows = rows.withColumn("ends", F.arrow_udf(_running_totals, "array<long>")(lengths))
    rows = rows.withColumns(
        {
            "formatted": F.array_join("pieces", ""),
            "loss_spans": F.array_compact(F.transform("turns", build_loss_span)),
        }
    )
    return unpack_row_struct(rows, "formatted", "loss_spans")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into canonical turns."""

    def parse_turn(formatted_turn: Column) -> Column:
        header, text = (F.split(formatted_turn, "\n", 2)[part] for part in (0, 1))
        return F.struct(
            _unescape(F.substr(header, F.lit(len(OPENING) + 1)), ROLE_ESCAPES).alias(
                "role"
            ),
            _unescape(text, TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, CLOSING), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    span_texts = F.arrow_udf(_slice_spans, "array<string>")(formatted, loss_spans)
    return F.transform(span_texts, lambda text: _unescape(text, TEXT_ESCAPES))


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    text = F.coalesce(text, F.lit(""))
    for raw, escaped in escapes:
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for raw, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


# These two run as Arrow UDFs because Spark built-ins would be quadratic in the number of turns.
def _running_totals(lengths: pa.Array) -> pa.Array:
    values, offsets = arrays.from_list_array(lengths)
    totals = arrays.lengths_to_offsets(values)
    return arrays.to_list_array(
        totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets)), offsets
    )


def _slice_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    substrings = [
        row_spans and [text[span["start"] : span["end"]] for span in row_spans]
        for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
    ]
    return pa.array(substrings, pa.list_(pa.string()))
