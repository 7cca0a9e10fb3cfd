"""Resample sources to target weights by entropy balancing, using only built-in Spark functions.

Among all document sampling rates that give every source its target word count, entropy balancing
chooses those closest in relative entropy to sampling each document once (Hainmueller, Political
Analysis 2012). The rates are ``exp(tilt * size)``, capped at ``max_copies``, with one ``tilt`` per
source: the Lagrange multiplier of its constraint, found by Newton's method on the convex dual. Long
documents therefore absorb most of the adjustment, which minimises the number of documents repeated
or dropped. The rates are then rounded to integer copy counts.

A document's size is its number of words, split on ASCII whitespace. A null or blank text has size 0
and is kept exactly once. A null source is treated as a regular source; a source with no weight has
a target of zero words. Ids may be null, and rows with the same id, text and source get the same
number of copies. Random draws are derived from hashes, so reruns are deterministic.

Per-source state stays in a DataFrame, and no step collects or sorts a source's documents.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.documents import pack_row_struct, unpack_row_struct
from civicmart.operators.paging import with_position
from civicmart.operators.skew import choose_join_strategy, lookup_join
from civicmart.session import checkpoint

# Sampling priorities are integers with PRIORITY_DIGITS radix digits of DIGIT_BITS bits each.
PRIORITY_DIGITS = 5
DIGIT_BITS = 8


class MixConfig(NamedTuple):
    """Target ``volume`` times the corpus word count, with at most ``max_copies`` per document."""

    volume: float = 1.5
    max_copies: int = 2
    seed: int = 0


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = checkpoint(docs.select("source").distinct())
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return with_position(sources, [F.asc_nulls_last("source")]).select(
        "source",
        weights[(F.col("position") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan for each input row, given ``weights`` (``source``, ``weight``).

    The columns are ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``,
    and the document's ``rate`` and ``copies``. A source's output word count differs from its
    target by at most half the size of one document, including its duplicates.
    """
    doc_sizes = checkpoint(
        docs.select("doc_id", *_alias_columns(_sampling_columns(config)))
    )
    plan = _with_copy_counts(
        doc_sizes, _solve_source_parameters(doc_sizes, weights, config), config
    )
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, preserving all columns."""
    source_params = _solve_source_parameters(
        checkpoint(docs.select(*_alias_columns(_sampling_columns(config)))),
        weights,
        config,
    )
    plan = _with_copy_counts(
        pack_row_struct(docs, **_sampling_columns(config)), source_params, config
    )
    return unpack_row_struct(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _sampling_columns(config: MixConfig) -> dict[str, Column]:
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    return {"source": F.col("source"), "size": size.cast("long"), "draw": draw}


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _solve_source_parameters(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``tilt`` and the rounding ``cutoff`` for each source."""
    if config.volume < 0 or config.max_copies < 1:
        raise ValueError(f"Not a valid mix: {config}")
    histogram = checkpoint(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    tilts = _solve_tilts(
        histogram, _allocate_targets(histogram, weights, config), config
    )
    cutoffs = _find_priority_cutoffs(doc_sizes, histogram, tilts, config)
    return checkpoint(lookup_join(tilts, cutoffs, ["source"], "left", null_safe=True))


def _allocate_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity."""
    source_sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = checkpoint(weights.groupBy("source").agg(F.sum("weight").alias("weight")))
    sources = lookup_join(source_sizes, weights, ["source"], "left", null_safe=True)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = checkpoint(sources.withColumn("weight", weight))

    capacity = F.col("source_size") * float(config.max_copies)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        [(num_capped, remaining_words, uncapped_weight)] = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(config.volume)
            - F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).collect()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(F.col("weight") * words_per_weight, capacity)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(config: MixConfig) -> Column:
    return F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(config.max_copies))
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Run Newton's method on the dual, one aggregation per step, until every constraint is met.

    Each document appears in only one constraint, so the Hessian is diagonal. ``low`` and ``high``
    bracket the solution, and a step that would leave the bracket falls back to bisection.
    """
    tilt = F.col("tilt")
    low = F.col("low")
    high = F.col("high")
    target = F.col("target")
    gradient = F.col("gradient")
    max_tilt = math.log(config.max_copies) + 1
    min_tilt = -1000.0
    is_capped = target >= F.col("source_size") * config.max_copies
    initial_tilt = F.when(target <= 0, min_tilt).when(is_capped, max_tilt)
    state = targets.withColumns(
        {
            "tilt": initial_tilt.otherwise(0.0),
            "low": F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)) - 1,
            "high": F.lit(max_tilt),
        }
    )
    join = choose_join_strategy(state)
    state_cols = state.columns

    expected_words = F.col("words") * _sampling_rate(config)
    below_cap = tilt * F.col("size") <= math.log(config.max_copies)
    converged = F.abs(gradient) <= F.greatest(target * 1e-11, F.lit(1e-3))
    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    next_tilt = F.when(converged, tilt).when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    )
    while True:
        dual = join(histogram, state, ["source"], null_safe=True).groupBy(*state_cols)
        dual = dual.agg(
            (F.sum(expected_words) - target).alias("gradient"),
            F.sum(F.when(below_cap, expected_words * F.col("size"))).alias("hessian"),
        )
        bracketed = dual.withColumns(
            {
                "low": F.when(gradient < 0, tilt).otherwise(low),
                "high": F.when(gradient > 0, tilt).otherwise(high),
            }
        )
        state = checkpoint(
            bracketed.withColumn("tilt", next_tilt.otherwise((low + high) / 2))
        )
        if state.filter(~converged).isEmpty():
            return state.select("source", "source_size", "target", "tilt")


def _sampling_priority(config: MixConfig) -> Column:
    """Return the Pareto sampling rank. Rounding up the lowest ranks preserves expected rates."""
    fraction = _sampling_rate(config) % 1
    draw = F.col("draw")
    rank = draw * (1 - fraction) / (draw * (1 - fraction) + (1 - draw) * fraction)
    return F.when(
        fraction > 0, F.floor(rank * (2 ** (PRIORITY_DIGITS * DIGIT_BITS) - 1))
    )


def _find_priority_cutoffs(
    doc_sizes: DataFrame, histogram: DataFrame, tilts: DataFrame, config: MixConfig
) -> DataFrame:
    """Find the priority below which rounding up brings each source closest to its target.

    This weighted quantile is found by radix selection, using one histogram per source and digit.
    """
    join = choose_join_strategy(tilts)
    base_words = F.sum(F.col("words") * F.floor(_sampling_rate(config)))
    state = join(histogram, tilts, ["source"], null_safe=True).groupBy("source", "tilt")
    state = state.agg(
        F.greatest(F.max("target") - base_words, F.lit(0.0)).alias("missing")
    )
    state = state.withColumn("cutoff", F.lit(0).cast("long"))

    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("cutoff")
    ) - F.col("words")
    for digit in reversed(range(PRIORITY_DIGITS)):
        priority_prefix = F.shiftright(_sampling_priority(config), digit * DIGIT_BITS)
        candidates = join(doc_sizes, state, ["source"], null_safe=True).filter(
            F.shiftright(priority_prefix, DIGIT_BITS) == F.col("cutoff")
        )
        bins = candidates.groupBy(
            "source", "tilt", "missing", priority_prefix.alias("cutoff")
        )
        bins = bins.agg(F.sum("size").alias("words"))
        eligible_bins = bins.withColumn(
            "missing", F.col("missing") - preceding_words
        ).filter("missing >= 0")
        last_bin = F.max(F.struct("cutoff", "missing", "words")).alias("last")
        state = (
            eligible_bins.groupBy("source", "tilt")
            .agg(last_bin)
            .select("source", "tilt", "last.*")
        )
        state = checkpoint(state)
    return state.selectExpr("source", "cutoff + int(2 * missing >= words) cutoff")


def _with_copy_counts(
    docs: DataFrame, source_params: DataFrame, config: MixConfig
) -> DataFrame:
    extra_copy = F.when(_sampling_priority(config) < F.col("cutoff"), 1).otherwise(0)
    return lookup_join(docs, source_params, ["source"], null_safe=True).withColumns(
        {
            "rate": _sampling_rate(config),
            "copies": (F.floor(_sampling_rate(config)) + extra_copy).cast("int"),
        }
    )
