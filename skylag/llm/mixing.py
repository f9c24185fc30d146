"""Mix sources to target weights with hash-threshold sampling, using only DataFrame operations.

Each document has a deterministic hash. A source is repeated in full as many times as its target allows, and
the remainder is filled with its documents whose hash is below a threshold. The threshold comes from a
histogram of sizes by hash prefix, refining only the bucket in which the budget is exhausted. Documents are
never sorted, and thresholds grow monotonically with the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.documents import word_count
from skylag.operators.counting import with_running_totals
from skylag.operators.joins import lookup_join
from skylag.operators.measured import Measured, checkpoint_and_measure
from skylag.sources.scratch import checkpoint_to_scratch

_HASH_BITS = 60
_BITS_PER_HISTOGRAM = 12
_HASH_UPPER_BOUND = 1 << _HASH_BITS


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling thresholds and the document sizes they were computed from."""

    rules: Measured
    sizes: DataFrame
    size: Column
    seed: int

    def report(self) -> DataFrame:
        """Return one row per document.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.
        """
        return lookup_join(self.sizes, self.rules, ["key"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_copy_count() * F.col("size")).alias("taken"),
            _copy_count().alias("copies"),
            F.when(~F.col("key.is_null"), F.col("key.name")).alias("source"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy of each document and all columns preserved."""
        keyed_docs = docs.select(
            *_sampling_columns(self.size, self.seed), F.struct("*").alias("row")
        )
        copies = F.explode(F.array_repeat(F.lit(True), _copy_count()))
        return (
            lookup_join(keyed_docs, self.rules, ["key"], "inner")
            .select("row", copies)
            .select("row.*")
        )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("corpus", F.lit(0))
    ranked = with_running_totals(sources, ["corpus"], [_source_key()], F.lit(1))
    weight_index = (F.col("n_before") % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    top_up: bool = True,
    seed: int = 0,
) -> MixPlan:
    """Plan how many copies of each document to sample so that sources split the budget according to ``weights``.

    The budget is ``share`` times the total document size, measured in words unless ``size`` is given. Each
    source's target is capped at ``max_repeats`` times its size, and the excess is redistributed by weight.
    Documents are never split. With ``top_up``, the budget left over at the threshold is filled as closely as
    possible; without it, the mix for a smaller share is always a subset of the mix for a larger one.

    Null is treated as a separate source, and sources without a weight are excluded. Null or empty texts have
    size 0 and use no budget. Rows are not deduplicated; those with equal or null ids share a hash and are
    sampled together. Very long texts are counted in full and never truncated. Extra columns are ignored, and
    an empty table produces an empty mix.
    """
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    sizes = checkpoint_to_scratch(docs.select("doc_id", *_sampling_columns(size, seed)))
    targets = _compute_source_targets(sizes, weights, share, max_repeats)
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.round(F.col("target") - repeats * F.col("source_size")).cast("long")
    rules = checkpoint_and_measure(
        targets.withColumns({"repeats": repeats, "budget": budget})
    )

    thresholds = _find_hash_thresholds(sizes, rules).selectExpr(
        "key", "threshold", "budget AS gap", "boundary_size"
    )
    rules = lookup_join(rules.rows, thresholds, ["key"]).fillna(
        {"threshold": _HASH_UPPER_BOUND, "gap": 0}
    )
    rules = (
        _add_top_up_thresholds(sizes, rules)
        if top_up
        else rules.withColumn("gap_threshold", F.lit(0))
    )
    return MixPlan(checkpoint_and_measure(rules), sizes, size, seed)


def _add_top_up_thresholds(sizes: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a second threshold for documents that fit the gap, or raise the first if that is closer to the target."""
    rules = checkpoint_and_measure(rules.withColumn("budget", F.col("gap")))
    candidates = (
        lookup_join(sizes, rules, ["key"])
        .where(_fits_gap())
        .select("key", "size", "hash")
    )
    remaining_budget = F.col("budget")
    boundary_size = F.col("boundary_size")
    gap_thresholds = _find_hash_thresholds(candidates, rules).select(
        "key",
        (
            F.col("threshold") + (remaining_budget * 2 > boundary_size).cast("long")
        ).alias("gap_threshold"),
        F.least(remaining_budget, boundary_size - remaining_budget).alias("miss"),
    )
    candidate_totals = candidates.groupBy("key").agg(F.sum("size").alias("offered"))
    rules = rules.rows.join(gap_thresholds, "key", "left").join(
        candidate_totals, "key", "left"
    )
    top_up_error = F.coalesce("miss", F.col("gap") - F.col("offered"), "gap")
    is_overshoot_closer = F.coalesce(
        boundary_size - F.col("gap") < top_up_error, F.lit(False)
    )
    return rules.withColumns(
        {
            "threshold": F.col("threshold") + is_overshoot_closer.cast("long"),
            "gap_threshold": F.when(is_overshoot_closer, 0).otherwise(
                F.coalesce("gap_threshold", F.lit(_HASH_UPPER_BOUND))
            ),
        }
    )


def _source_key() -> Column:
    """Return a null-safe join and sort key for ``source``, with nulls ordered last."""
    source = F.col("source").cast("string")
    return F.struct(
        source.isNull().alias("is_null"), F.coalesce(source, F.lit("")).alias("name")
    )


def _sampling_columns(size: Column, seed: int) -> list[Column]:
    doc_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS)
    return [_source_key().alias("key"), size.alias("size"), doc_hash.alias("hash")]


def _fits_gap() -> Column:
    return (F.col("hash") >= F.col("threshold")) & F.col("size").between(
        1, F.col("gap")
    )


def _copy_count() -> Column:
    is_sampled = (F.col("hash") < F.col("threshold")) | (
        _fits_gap() & (F.col("hash") < F.col("gap_threshold"))
    )
    has_remainder = F.col("target") > F.col("repeats") * F.col("source_size")
    return (F.col("repeats") + (is_sampled & has_remainder).cast("int")).cast("int")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = checkpoint_to_scratch(
        source_sizes.join(source_weights, "key", "left").fillna({"weight": 0.0})
    )
    size_cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        is_capped = size_cap <= F.col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, size_cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (total_size * share - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "key",
                "source_size",
                F.least(F.col("weight") * level, size_cap).alias("target"),
            )
        level = next_level


def _find_hash_thresholds(sizes: DataFrame, budgets: Measured) -> DataFrame:
    """Return each source's ``threshold``: the hash of the first document that exceeds the remaining budget.

    Each row also has the remaining ``budget`` and that document's size. Sources that fit entirely are omitted.
    """
    boundaries = budgets.select("key", "budget", "0L AS bucket")
    for shift in range(_HASH_BITS - _BITS_PER_HISTOGRAM, -1, -_BITS_PER_HISTOGRAM):
        bucket_docs = lookup_join(
            sizes, boundaries.select("key", "budget", "bucket"), ["key"], "inner"
        ).where(F.shiftright("hash", shift + _BITS_PER_HISTOGRAM) == F.col("bucket"))
        histogram = bucket_docs.groupBy(
            "key", "budget", F.shiftright("hash", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("boundary_size"),
            F.min("hash").alias("threshold"),
            F.max("hash").alias("last"),
        )
        preceding_size = F.sum("boundary_size").over(
            Window.partitionBy("key").orderBy("bucket")
        ) - F.col("boundary_size")
        remaining_budgets = histogram.withColumn(
            "budget", F.col("budget") - preceding_size
        )
        boundaries = checkpoint_and_measure(
            remaining_budgets.where("budget >= 0 AND budget < boundary_size")
        )
        if boundaries.rows.where("threshold < last").isEmpty():
            break
    return boundaries.rows
