"""A toxicity classifier: a factorization machine over hashed terms.

Besides a weight per term, the model learns pairwise interactions, so it can distinguish an insult aimed at a group
from either word on its own. Every term is a candidate feature, and an L1 penalty selects among them. The penalty is
higher for terms with little evidence, alone or in a pair, as in the adaptive lasso (Zou, 2006).

The penalty keeps most weights at zero, so the model is fitted on a working set. An initial fit uses the terms that
are individually significant. Spark then screens all terms in the sample against that fit's residuals, and the final
fit adds every term whose gradient exceeds its penalty or that has a significant interaction with another term.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.batches import slice_by_bytes, map_batches, map_texts
from skylag.llm.documents import text_bytes
from skylag.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
    score_feature_interactions,
)
from skylag.llm.labelled import sample_per_class, sigmoid, with_prediction
from skylag.llm.terms import extract_hashed_terms
from skylag.sources.scratch import checkpoint_to_scratch

# Chi-squared thresholds: significance at 1% for one term's association with the label, a level not reached by chance
# among a million pairs, and a level not reached by chance among billions, from which a term gets full weight.
_TERM_EVIDENCE = 6.63
_PAIR_EVIDENCE = 25
_SURE_EVIDENCE = 50
# Added to the variance of a pair's residuals, so that a handful of texts is never significant.
_MIN_VARIANCE = 5
# Terms get full weight in texts of up to about this many words; longer texts need more occurrences for the same effect.
_FULL_WEIGHT_WORDS = 200
# Sums use fixed-point integers, which are order-independent, so the model does not depend on partitioning.
_FIXED_POINT_SCALE = 1 << 16
_FIRST_STEPS, _FINAL_STEPS = 400, 1200


class KnownTerms(NamedTuple):
    """A model's vocabulary: the term hashes and a scale factor from 0 to 1 for each."""

    hashes: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "KnownTerms":
        """Build a vocabulary from ``term`` and ``evidence`` rows, using the maximum evidence per term."""
        max_evidence = (
            table.group_by("term").aggregate([("evidence", "max")]).sort_by("term")
        )
        return cls(
            max_evidence["term"].to_numpy(),
            np.minimum(max_evidence["evidence_max"].to_numpy() / _SURE_EVIDENCE, 1),
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: KnownTerms
    machine: FactorizationMachine

    def probability(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that a full text is toxic. Null and empty texts are scored by the bias alone."""
        return map_texts(spark, text_bytes(text_col), self.probabilities, "double")

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for every row, regardless of its id or text length.

        Duplicate rows get the same score, a score equal to the threshold counts as toxic, other columns are not
        read, and empty input gives an empty result.
        """
        return with_prediction(docs, self.probability(docs.sparkSession), threshold)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with all their columns."""
        return docs.where(self.probability(docs.sparkSession) < threshold)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`probability` for a batch of UTF-8 texts inside a task."""
        return pa.array(
            sigmoid(self.machine.log_odds(_extract_features(self.terms, texts)))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    per_class: int = 12_000,
    n_factors: int = 4,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``per_class`` documents of each class, toxic (1) and clean (0).

    See :func:`sample_per_class`; no other limit applies. ``penalty`` is relative to the log loss summed over
    the sample. Unless both classes are present, no term is informative and the model predicts the smoothed
    proportion of toxic documents for every text.
    """
    sample = sample_per_class(docs, labels, label, per_class)
    is_toxic = F.col("label") == 1
    n_toxic, n_clean, mean_weight = sample.agg(
        F.count_if(is_toxic), F.count_if(~is_toxic), F.avg("weight")
    ).first()

    def fit_on_terms(
        terms: KnownTerms, n_steps: int
    ) -> tuple[ToxicityModel, np.ndarray]:
        features, targets, weights = _collect_training_data(sample, terms)
        penalty_per_row = penalty / max(features.n_rows, 1)
        machine = fit_factorization_machine(
            features,
            targets,
            weights,
            len(terms.hashes),
            n_factors,
            penalty_per_row,
            n_steps,
        )
        residuals = (
            (sigmoid(machine.log_odds(features)) - targets)
            * weights
            / (mean_weight or 1)
        )
        return ToxicityModel(terms, machine), residuals

    if not n_toxic or not n_clean:
        return fit_on_terms(KnownTerms(np.zeros(0, np.int64), np.zeros(0)), 0)[0]
    term_scores = _score_terms(sample, n_toxic, n_clean)
    significant_terms = term_scores.where(F.col("evidence") >= _TERM_EVIDENCE).toArrow()
    initial_model, residuals = fit_on_terms(
        KnownTerms.of(significant_terms), _FIRST_STEPS
    )

    # A pair's residual sum is bounded by either term's one-sided sums, which prunes most pairs without scoring them.
    is_pair_candidate = (
        F.greatest("missed", "accused")
        >= math.sqrt(_PAIR_EVIDENCE * _MIN_VARIANCE) * mean_weight
    )
    exceeds_penalty = (
        F.abs("slope") * F.col("evidence") / _SURE_EVIDENCE > penalty * mean_weight
    )
    term_stats = _sum_by_term(
        sample,
        partial(_error_contributions, initial_model),
        ("slope", "missed", "accused"),
    ).join(term_scores, "term")
    candidates = (
        term_stats.where(is_pair_candidate | exceeds_penalty)
        .select("term", "evidence", is_pair_candidate, exceeds_penalty)
        .toArrow()
    )
    pair_candidates, high_gradient_terms = (
        candidates.filter(mask).select(["term", "evidence"])
        for mask in candidates.columns[2:]
    )
    features = _collect_training_data(
        sample,
        KnownTerms(pair_candidates["term"].to_numpy(), np.ones(len(pair_candidates))),
    )[0]
    interaction_scores = score_feature_interactions(
        features, residuals, len(pair_candidates), _MIN_VARIANCE
    )
    interacting_terms = pa.table(
        {"term": pair_candidates["term"], "evidence": interaction_scores}
    ).filter(interaction_scores >= _PAIR_EVIDENCE)
    return fit_on_terms(
        KnownTerms.of(
            pa.concat_tables(
                [significant_terms, high_gradient_terms, interacting_terms],
                promote_options="default",
            )
        ),
        _FINAL_STEPS,
    )[0]


def _extract_features(terms: KnownTerms, texts: pa.Array) -> SparseRows:
    occurrences = extract_hashed_terms(texts)
    feature_idx = (
        pc.index_in(occurrences.term, pa.array(terms.hashes)).fill_null(-1).to_numpy()
    )
    n_features = max(len(terms.hashes), 1)
    flat_idx, counts = np.unique(
        occurrences.text[feature_idx >= 0] * n_features + feature_idx[feature_idx >= 0],
        return_counts=True,
    )
    row, col = np.divmod(flat_idx, n_features)
    return SparseRows(
        len(texts),
        row,
        col,
        _value(counts, _length_discount(occurrences.n_words)[row]) * terms.scales[col],
    )


def _value(count: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return np.log2(1 + count * np.sqrt(discount))


def _length_discount(n_words: np.ndarray) -> np.ndarray:
    return 1 / (1 + n_words / _FULL_WEIGHT_WORDS)


def _collect_training_data(
    sample: DataFrame, terms: KnownTerms
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the sample's features for ``terms``, its labels and its weights, in a deterministic row order."""
    schema = (
        "doc_id bigint, label int, weight double, slots array<int>, values array<float>"
    )
    featurized = map_batches(
        sample.withColumn("doc_id", F.xxhash64("doc_id")),
        partial(_build_training_rows, terms),
        schema,
    )
    table = featurized.toArrow().sort_by("doc_id")
    indices = table["slots"].combine_chunks()
    values = table["values"].combine_chunks()
    coo_arrays = (pc.list_parent_indices(indices), indices.flatten(), values.flatten())
    features = SparseRows(len(table), *(column.to_numpy() for column in coo_arrays))
    return features, table["label"].to_numpy(), table["weight"].to_numpy()


def _build_training_rows(
    terms: KnownTerms, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["content"]):
            features = _extract_features(terms, batch["content"][chunk])
            offsets = features.bounds().astype(np.int32)
            indices = pa.ListArray.from_arrays(offsets, features.slot.astype(np.int32))
            values = pa.ListArray.from_arrays(
                offsets, features.value.astype(np.float32)
            )
            passthrough = {
                name: batch[name][chunk] for name in ("doc_id", "label", "weight")
            }
            yield pa.record_batch({**passthrough, "slots": indices, "values": values})


class _DocTermCounts(NamedTuple):
    """The text index, term count and text length discount for each distinct (text, term) pair in a batch."""

    text: np.ndarray
    count: np.ndarray
    discount: np.ndarray


def _sum_by_term(
    sample: DataFrame, contribution_fn: Callable, names: tuple[str, ...]
) -> DataFrame:
    """Sum the values returned by ``contribution_fn`` per ``term``, over the texts that contain the term."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["content"])
        ):
            occurrences = extract_hashed_terms(texts["content"])
            flat_idx, counts = np.unique(
                occurrences.term * len(texts) + occurrences.text, return_counts=True
            )
            term, text_idx = np.divmod(flat_idx, len(texts))
            term_starts = np.flatnonzero(np.diff(term, prepend=-1))
            contributions = contribution_fn(
                texts,
                _DocTermCounts(
                    text_idx, counts, _length_discount(occurrences.n_words)[text_idx]
                ),
            )
            sums = (
                np.add.reduceat(
                    np.rint(values * _FIXED_POINT_SCALE).astype(np.int64), term_starts
                )
                for values in contributions
            )
            yield pa.record_batch([term[term_starts], *sums], ["term", *names])

    partial_sums = map_batches(
        sample,
        compute_partial_sums,
        ", ".join(f"{name} bigint" for name in ("term", *names)),
    )
    return partial_sums.groupBy("term").agg(
        *((F.sum(name) / _FIXED_POINT_SCALE).alias(name) for name in names)
    )


def _class_contributions(
    texts: pa.RecordBatch, cells: _DocTermCounts
) -> tuple[np.ndarray, ...]:
    is_toxic = texts["label"].to_numpy()[cells.text]
    term_freq = cells.count * cells.discount
    return is_toxic, is_toxic * term_freq, 1 - is_toxic, (1 - is_toxic) * term_freq


def _error_contributions(
    model: ToxicityModel, texts: pa.RecordBatch, cells: _DocTermCounts
) -> tuple[np.ndarray, ...]:
    residuals = (
        model.probabilities(texts["content"]).to_numpy() - texts["label"].to_numpy()
    )
    weighted_residuals = (residuals * texts["weight"].to_numpy())[cells.text]
    return (
        weighted_residuals * _value(cells.count, cells.discount),
        np.maximum(-weighted_residuals, 0),
        np.maximum(weighted_residuals, 0),
    )


def _score_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Score each term's association with the label as the geometric mean of G-tests on document and term frequency.

    Document frequency alone favours rare words from a few long texts, and term frequency alone favours words
    repeated in a single text.
    """
    names = ("toxic", "toxic_uses", "clean", "clean_uses")
    counts = checkpoint_to_scratch(_sum_by_term(sample, _class_contributions, names))
    toxic_docs, toxic_freq, clean_docs, clean_freq = map(F.col, names)
    total_toxic_freq, total_clean_freq = counts.agg(
        F.sum(toxic_freq), F.sum(clean_freq)
    ).first()
    doc_freq_score = _g_statistic(toxic_docs, clean_docs, n_toxic, n_clean)
    term_freq_score = _g_statistic(
        toxic_freq, clean_freq, total_toxic_freq or 0, total_clean_freq or 0
    )
    # A term that occurs in only one text provides no evidence.
    evidence = F.when(
        toxic_docs + clean_docs > 1, F.sqrt(doc_freq_score * term_freq_score)
    ).otherwise(0)
    return counts.select("term", evidence.alias("evidence"))


def _g_statistic(
    count_a: Column, count_b: Column, total_a: float, total_b: float
) -> Column:
    """Return the G-test statistic comparing the proportions ``count_a / total_a`` and ``count_b / total_b``."""
    conditional_entropy = _scaled_entropy(count_a, count_b) + _scaled_entropy(
        total_a - count_a, total_b - count_b
    )
    return F.greatest(
        2 * (_scaled_entropy(F.lit(total_a), F.lit(total_b)) - conditional_entropy),
        F.lit(0.0),
    )


def _scaled_entropy(count_a: Column, count_b: Column) -> Column:
    """Return the entropy of two counts, multiplied by their sum."""

    def xlogx(count: Column) -> Column:
        return F.zeroifnull(count * F.log(count))

    return xlogx(count_a + count_b) - xlogx(count_a) - xlogx(count_b)
