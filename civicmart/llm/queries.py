"""Named queries that run the corpus operators over the full tables in a data directory."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm import (
    backoff,
    decontamination,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    sharding,
    toxicity,
)
from civicmart.llm.license_templates import BASE_NOTICES
from civicmart.session import create_scratch_folder
from civicmart.sources.inputs import input_path

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(input_path(data_dir, table_name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the third held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood using leave-one-out trigram counts."""
    return backoff.score_against_rest(read_table(spark, data_dir, "documents"))


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the document files into equal-sized shards and return each row's assignment."""
    docs = read_table(spark, data_dir, "documents")
    files = sorted(map(unquote, docs.inputFiles()))
    shard_paths = sharding.reshard_files(
        spark, files, f"{create_scratch_folder(spark).path}/shards", SHARDS
    )
    return sharding.read_shards(spark, shard_paths, docs.schema).select(
        "doc_id",
        sharding.row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _is_in_fold(2, of=4)
    model = language.fit_languages(docs.filter(~is_holdout))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding holdout labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document names or quotes, and the positions of base notices."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_NOTICES)
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose ID is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search_index(index, vectors.filter("vec_id % 100 = 0"), k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, paired with the matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a source-weighted mix at 150% of corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies taken", "copies"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component of near-duplicates."""
    return jaccard.find_similarity_components(read_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(1, of=3)
