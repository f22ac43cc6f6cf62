"""Resample sources to target weights using capped water-filling.

Each source is allocated a share of the budget proportional to its weight, capped at a maximum number of epochs. The
excess from capped sources is redistributed to the others by weight. A source reaches its target by repeating all of its
documents for a whole number of epochs, plus a seeded sample of them for the fractional epoch.

The plan is a DataFrame with one row per source, so it scales to any number of sources. It is applied by a lookup join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    equal_null,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ritornello.operators.joins import lookup_join
from ritornello.operators.ordering import SUM, Timelines, assign_ids
from ritornello.sources.files import materialize

_PLAN_COLUMNS = ("source_size", "target", "whole_epochs", "last_draw")


@dataclass(frozen=True)
class MixRules:
    """Source mixing configuration. `budget` is the output size as a multiple of the corpus size."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget can't be negative, and max_epochs must be positive"
            )


def mix_sources(
    docs: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Resample documents to the source weights, preserving all columns. See `plan_mix` for edge cases."""
    plan = plan_mix(materialize(measure_documents(docs, rules.seed)), weights, rules)
    packed = docs.select(
        "source", _sampling_hash(rules.seed), struct("*").alias("document")
    )
    repeated = with_copies(packed, plan).select(
        "document", explode(array_repeat(lit(0), col("copies")))
    )
    return repeated.select("document.*")


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's `doc_id`, `source`, whitespace-delimited word count (`size`) and sampling hash (`draw`)."""
    word_count = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")))
    return docs.select(
        "doc_id",
        "source",
        word_count.cast("bigint").alias("size"),
        _sampling_hash(seed),
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in `pattern` round-robin to the sources, sorted by code point with nulls last."""
    ranked = assign_ids(
        docs.select("source").distinct(), "rank", [asc_nulls_last("source")], start=0
    )
    return ranked.select(
        "source",
        lit([*map(float, pattern)])[col("rank") % len(pattern)].alias("weight"),
    )


def plan_mix(
    doc_stats: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
) -> DataFrame:
    """Compute each source's `source_size`, `target` and sampling parameters.

    `doc_stats` is the output of `measure_documents`, and `weights` has the columns `source` and `weight`.

    A document is repeated `whole_epochs` times, plus once if its `draw` is at most `last_draw`. That cutoff is where
    the cumulative size is closest to the target, so a source misses its target by at most half a document.

    Null is treated as a regular source. A source with no words or no positive, finite weight gets a target of zero, and
    duplicate weight rows for a source are summed. If the budget exceeds the total of the caps, every source is capped.
    Rows with duplicate ids are all counted and sampled together; rows with a null id are sampled by their text hash.
    """
    source_sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    is_valid_weight = (col("weight") > 0) & (col("weight") < math.inf)
    grouped_weights = weights.where(is_valid_weight).groupBy(
        col("source").alias("weighted")
    )
    sources = materialize(
        source_sizes.join(
            grouped_weights.agg(F.sum("weight").alias("weight")),
            equal_null("source", "weighted"),
            "left",
        )
        .select(
            "source", "source_size", zeroifnull("weight").cast("double").alias("weight")
        )
        .withColumn("cap", col("source_size") * float(rules.max_epochs))
    )
    target = least("cap", col("weight") * _solve_water_filling(sources, rules.budget))
    whole_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    targets = sources.select(
        "source", "source_size", target.alias("target")
    ).withColumn("whole_epochs", whole_epochs)

    remainder = col("target") - col("whole_epochs") * col("source_size")
    sizes_by_hash = doc_stats.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    running_totals = (
        Timelines.in_slices(sizes_by_hash, ["source"], ["draw"])
        .with_earlier("before", SUM, col("size"))
        .rows()
    )
    partial_epoch = lookup_join(
        running_totals,
        targets.select("source", remainder.alias("remainder")),
        ["source"],
        where=zeroifnull("before") + col("size") / 2 < col("remainder"),
        spread_by=["draw"],
        sample_from=doc_stats,
        match_nulls=True,
    )
    cutoffs = partial_epoch.groupBy(col("source").alias("cut")).agg(
        F.max("draw").alias("last_draw")
    )
    return materialize(
        targets.join(cutoffs, equal_null("source", "cut"), "left").select(
            "source", *_PLAN_COLUMNS
        )
    )


def with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the mix plan on `source` and add each row's repeat count as `copies`. Requires a `draw` column."""
    joined = lookup_join(
        df.drop(*_PLAN_COLUMNS),
        plan,
        ["source"],
        "left",
        spread_by=["draw"],
        match_nulls=True,
    )
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return joined.withColumn(
        "copies", (zeroifnull("whole_epochs") + extra_copy).cast("int")
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), coalesce("doc_id", xxhash64("text"))).alias("draw")


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the water level: the size allocated per unit of weight to sources below their cap.

    Each iteration clamps the sources over their cap and redistributes the remaining budget, until the level converges.
    """
    level = 0.0
    while True:
        is_capped = col("cap") < col("weight") * level
        remaining_budget = F.sum("source_size") * float(budget) - zeroifnull(
            F.sum(when(is_capped, col("cap")))
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level
