"""Category suggestions for complaint types missing from the manually maintained mapping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.rows import most_frequent_value
from civicmart.functions.text import standard_spelling, words
from civicmart.plans.dimensions import deduplicate_category_mapping
from civicmart.session import checkpoint

# Feature weights by source field.
FEATURE_WEIGHTS = {"name": 1.0, "agency": 1.0, "descriptor": 0.3}


def suggest_categories(staged: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each unmapped type's request count, suggested category, confidence and top feature.

    Types that differ only in case, spacing or accents share a normalised key (``family``) and get
    the same suggestion: the category of a mapped variant, if there is one. Otherwise each feature
    (name tokens, descriptor tokens and agencies) votes for the categories of the mapped families
    that share it. A family with no shared features gets nulls.
    """
    mapped = deduplicate_category_mapping(mapping)
    request_counts = checkpoint(
        staged.dropna(subset="complaint_type")
        .groupBy("complaint_type", "descriptor", "agency")
        .count()
        .withColumn("family", _normalized_type_key())
    )
    variant = F.expr(
        "struct(category, 1D AS confidence, 'spelling: ' || complaint_type AS clue)"
    )
    mapped_variants = mapped.groupBy(_normalized_type_key().alias("family")).agg(
        F.min(variant).alias("twin")
    )
    return (
        request_counts.groupBy("complaint_type", "family")
        .agg(F.sum("count").alias("requests"))
        .join(mapped, "complaint_type", "left_anti")
        .join(mapped_variants, "family", "left")
        .join(
            _score_categories(
                _extract_features(request_counts),
                mapped_variants.select("family", "twin.category"),
            ),
            "family",
            "left",
        )
        .withColumn("best", F.coalesce("twin", "voted"))
        .selectExpr(
            "complaint_type",
            "requests",
            "best.category AS suggested_category",
            "best.confidence",
            "best.clue",
        )
    )


def _normalized_type_key() -> Column:
    return F.collate(F.array_join(words("complaint_type"), " "), "UNICODE_CI_AI")


def _extract_features(request_counts: DataFrame) -> DataFrame:
    """Extract features per family; ``strength`` scales with the share of requests having each."""
    tokens_by_source = {
        "name": words("complaint_type"),
        "agency": F.array_compact(F.array(standard_spelling("agency"))),
        "descriptor": words("descriptor"),
    }
    sources = F.array(
        *[
            F.struct(
                F.lit(source), F.lit(FEATURE_WEIGHTS[source]), F.array_distinct(tokens)
            )
            for source, tokens in tokens_by_source.items()
        ]
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("family"))
    return (
        request_counts.withColumn("share", share)
        .select("family", "share", F.inline(sources).alias("kind", "weight", "texts"))
        .withColumn("text", F.explode("texts"))
        .groupBy("family", F.concat_ws(": ", "kind", "text").alias("clue"))
        .agg(F.expr("sum(weight * share) AS strength"))
    )


def _score_categories(features: DataFrame, mapped: DataFrame) -> DataFrame:
    """Pick each family's category by weighted vote.

    Each feature's category share is squared so that discriminative features outweigh common ones.
    """
    total_support = F.sum("support").over(Window.partitionBy("clue"))
    category_weights = (
        features.join(mapped, "family")
        .groupBy("clue", "category")
        .agg(F.sum("strength").alias("support"))
        .withColumn("leaning", F.pow(F.col("support") / (total_support + 0.5), 2))
    )
    scores = (
        features.join(category_weights, "clue")
        .withColumn("vote", F.expr("strength * leaning"))
        .groupBy("family", "category")
        .agg(
            F.sum("vote").alias("votes"),
            most_frequent_value("clue", "vote").alias("clue"),
        )
    )
    top_category = F.struct(
        most_frequent_value("category", "votes").alias("category"),
        F.expr("max(votes) / sum(votes) AS confidence"),
        F.min_by("clue", F.struct(F.negative("votes"), "category")).alias("clue"),
    )
    return scores.groupBy("family").agg(top_category.alias("voted"))
