"""Shared helpers for the text classifiers: bounded stratified sampling and a common prediction schema."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.documents import text_bytes
from skylag.sources.scratch import checkpoint_to_scratch


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> DataFrame:
    """Sample up to ``per_class`` documents per class, returning ``doc_id``, ``content``, ``label`` and ``weight``.

    Documents are sampled by the hash of their id, and the weights restore the original class distribution.
    Null ids and labels other than 0 and 1 are ignored. Duplicate ids are deduplicated by taking the maximum
    label and the maximum text.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .dropna()
    )
    deduplicated_labels = checkpoint_to_scratch(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    class_counts = dict(deduplicated_labels.groupBy("label").count().collect())
    negatives, positives = (
        deduplicated_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        .withColumn("weight", F.lit(max(1.0, class_counts.get(label, 0) / per_class)))
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", text_bytes().alias("content")).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    return checkpoint_to_scratch(
        sampled_docs.groupBy("doc_id", "label", "weight").agg(
            F.max("content").alias("content")
        )
    )


def with_prediction(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted``, which is 1 when the score is at least ``threshold``."""
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def prior_log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted log-odds of label 1, with add-one smoothing to keep the result finite."""
    return float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
