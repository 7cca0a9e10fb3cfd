"""Normalise chat records with different layouts into canonical turns using schema fingerprints.

A JSON record's *fingerprint* is the hash of its non-null field paths, such as
``messages[].role``. Each fingerprint maps to the first layout whose required paths are present.
Layouts are declarative: a schema and a SQL expression that extracts the turns.

Canonical ``turns`` are an array of (``role``, ``text``) structs, where neither field is ever null.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.documents import pack_row_struct, unpack_row_struct
from civicmart.llm.words import decode_strings
from civicmart.operators.paging import with_position
from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint

TURNS = "array<struct<role: string, text: string>>"


class Layout(NamedTuple):
    """A chat format that matches records containing all ``paths``.

    Records are parsed with ``schema`` and exposed as ``r`` to the ``turns`` SQL expression.
    """

    name: str
    paths: tuple[str, ...]
    schema: str
    turns: str


def _exchange_sql(user_expr: str, assistant_expr: str) -> str:
    """Build SQL for a user turn and an assistant turn, preceded by the system prompt if present."""
    turns = zip(
        ("system", "user", "assistant"), ("r.system", user_expr, assistant_expr)
    )
    structs_sql = ", ".join(
        f"named_struct('role', '{role}', 'text', {text})" for role, text in turns
    )
    return f"filter(array({structs_sql}), turn -> turn.text is not null)"


LAYOUTS = (
    Layout(
        "message_parts",
        ("messages[].content[].text",),
        # Only a variant can distinguish an array of parts from a string that looks like one.
        "messages array<struct<role: string, content: variant>>",
        """transform(r.messages, m -> struct(m.role, coalesce(
            array_join(try_cast(m.content AS array<struct<text: string>>).text, ''),
            try_cast(m.content AS string))))""",
    ),
    Layout(
        "messages",
        ("messages[].role",),
        "messages array<struct<role: string, content: string>>",
        "r.messages",
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        "conversations array<struct<from: string, value: string>>",
        """transform(r.conversations, m ->
            struct(decode(m.from, 'human', 'user', 'gpt', 'assistant', m.from), m.value))""",
    ),
    Layout("turns", ("turns[].role",), f"turns {TURNS}", "r.turns"),
    Layout(
        "instruction",
        ("instruction", "output"),
        "system string, instruction string, input string, output string",
        _exchange_sql(
            r"concat_ws('\n\n', r.instruction, if(r.input = '', null, r.input))",
            "r.output",
        ),
    ),
    Layout(
        "completion",
        ("prompt", "completion"),
        "system string, prompt string, completion string",
        _exchange_sql("r.prompt", "r.completion"),
    ),
    Layout(
        "question",
        ("question", "answer"),
        "system string, question string, answer string",
        _exchange_sql("r.question", "r.answer"),
    ),
)


def with_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON ``record`` column and add ``fingerprint``, ``layout`` and ``turns``.

    Existing columns with those names are replaced, and no rows are dropped or merged. Records that
    match no layout get null ``layout`` and ``turns``; count them by fingerprint to find missing
    layouts. Records that are null or not JSON objects also get a null fingerprint.
    """

    @F.arrow_udf("struct<fingerprint: string, layout: string>")
    def detect_layouts(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str | None, str | None] = {None: None}
        results = []
        for paths in map(field_paths, decode_strings(texts)):
            fingerprint = None if paths is None else _fingerprint_paths(paths)
            if fingerprint not in layout_cache:
                matches = (
                    layout.name for layout in layouts if paths.issuperset(layout.paths)
                )
                layout_cache[fingerprint] = next(matches, None)
            results.append((fingerprint, layout_cache[fingerprint]))
        return pa.array(
            results, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        )

    def extract_turns(layout: Layout) -> Column:
        turns_sql = f"transform(array(from_json(record, '{layout.schema}')), r -> {layout.turns})[0]"
        return F.when(F.col("layout") == layout.name, F.expr(turns_sql).cast(TURNS))

    rows = pack_row_struct(
        records, record=F.col("record"), shape=detect_layouts("record")
    )
    rows = rows.select("row", "record", "shape.*")
    turns = F.transform(F.coalesce(*map(extract_turns, layouts)), _fill_turn_nulls)
    return unpack_row_struct(
        rows.withColumn("turns", turns), "fingerprint", "layout", "turns"
    )


def collect_turns(rows: DataFrame, max_turns: int = 1000) -> DataFrame:
    """Aggregate turn-level rows into conversations (``conv_id``, ``part``, ``turns``).

    Each input row (``conv_id``, ``turn``, ``role``, ``text``) is one turn; duplicates are kept.
    Turns are sorted by turn number (nulls last), then role and text. Rows with a null id form one
    conversation. ``part`` is null unless a conversation exceeds ``max_turns``, in which case it is
    split across rows. Concatenating their formatted texts in ``part`` order gives the formatted
    text of the full conversation.
    """
    message = _fill_turn_nulls(F.struct("role", "text")).alias("said")
    turns = rows.select(
        "conv_id", F.struct(F.isnull("turn"), "turn", message).alias("placed")
    )
    turn_counts = rows.groupBy("conv_id").count()
    oversized_ids = checkpoint(
        turn_counts.filter(F.col("count") > max_turns).select("conv_id")
    )

    parts = lookup_join(turns, oversized_ids, ["conv_id"], "left_anti", null_safe=True)
    parts = parts.withColumn("part", F.lit(None).cast("long"))
    if not oversized_ids.isEmpty():
        oversized = lookup_join(
            turns, oversized_ids, ["conv_id"], "left_semi", null_safe=True
        )
        oversized = with_position(oversized, turns.columns)
        parts = parts.union(
            oversized.selectExpr(*turns.columns, f"position div {max_turns}")
        )
    sorted_turns = F.sort_array(F.collect_list("placed"))["said"]
    return parts.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))


def field_paths(record: str) -> frozenset[str] | None:
    """Return the paths of all non-null leaf values, or None if ``record`` is not a JSON object."""
    try:
        parsed = json.loads(record)
        return (
            frozenset(_iter_json_paths(parsed, ""))
            if isinstance(parsed, dict)
            else None
        )
    except (ValueError, RecursionError):
        return None


def _iter_json_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_json_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_json_paths(child, f"{path}[]")
    elif value is not None:
        yield path


def _fingerprint_paths(paths: frozenset[str]) -> str:
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()


def _fill_turn_nulls(turn: Column) -> Column:
    return F.struct(
        *(F.coalesce(turn[name], F.lit("")).alias(name) for name in ("role", "text"))
    )
