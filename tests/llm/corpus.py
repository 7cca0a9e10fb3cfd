"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Null and duplicate IDs; null, blank and non-alphabetic texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "aa", "web"),
    (9003, " \t\n", "aa", None),
    (9004, "12 + 3 = 15 🙂", None, "web"),
    (None, "a row that has no id", "aa", "web"),
    (9005, "one id with its first text", "aa", "web"),
    (9005, "and something else under that number", "aa", "books"),
    *[(9006, "Ünïcode row\u00a0that is given\x00twice", "aa", "web")] * 2,
]
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row row_key text_key size draw rate copies target weight block piece file node shingle count "
    "set_key Score regions old_shard _salt col a.b"
).split()


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = "ba de ki lo mu na".split()
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace randomly chosen words with unique tokens."""
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = [F.lit(name).alias(name) for name in COLLIDING_COLUMNS]
    tags = F.create_map(F.lit("kind"), F.lit("test")).alias("tags")
    return (
        create_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(3, "doc_id")
        .select("*", *extra_columns, tags)
    )


def assert_extra_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    extra_values = result_df.select(
        *(F.col(f"`{name}`") for name in COLLIDING_COLUMNS)
    ).first()
    assert extra_values is None or list(extra_values) == COLLIDING_COLUMNS


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))
