"""A compression-based quality classifier with one dictionary trained on good text and one on bad text.

Text compresses better with the Zstandard dictionary of its own class. A logistic model maps the per-byte
difference between the two compressed sizes to a probability. The compression ratio with the good dictionary
is a second feature, since highly repetitive text compresses to almost nothing with either dictionary.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.batches import map_texts
from skylag.llm.documents import text_bytes
from skylag.llm.labelled import (
    sample_per_class,
    prior_log_odds,
    sigmoid,
    with_prediction,
)

# Compress in chunks: in a long text, back-references to earlier content mask the effect of the dictionary.
_CHUNK_BYTES = 256
_FRAME_OVERHEAD_BYTES = 9
_COMPRESSION_LEVEL = 3
_N_FOLDS = 4
# Below this size there is too little data to train on, so the raw text is used as the dictionary.
_MIN_TRAINING_BYTES = 16_384
# Additive smoothing: every text gets this many pseudo-bytes that compress by half with both dictionaries,
# so that a one-byte difference in a very short text is not mistaken for signal.
_SMOOTHING_BYTES = 64


@dataclass(frozen=True)
class Dictionaries:
    good: bytes
    bad: bytes

    @classmethod
    def train(
        cls, examples: Sequence[tuple[int, bytes]], n_bytes: int
    ) -> "Dictionaries":
        """Train one dictionary per class from ``(label, text)`` pairs."""
        return cls(
            *(
                _train_dictionary(
                    [text for label, text in examples if label == class_label], n_bytes
                )
                for class_label in (1, 0)
            )
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return two per-byte features per text: the good dictionary's saving over the bad, and its compressed size."""
        contents = texts.to_pylist()
        good_sizes, bad_sizes = (
            _compressed_sizes(dictionary, contents)
            for dictionary in (self.good, self.bad)
        )
        n_bytes = np.array([len(text) for text in contents]) + _SMOOTHING_BYTES
        return (
            np.column_stack([bad_sizes - good_sizes, good_sizes + _SMOOTHING_BYTES / 2])
            / n_bytes[:, None]
        )

    def evidence_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.evidence(texts).tolist(), pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and logistic coefficients; ``curve`` holds the feature weights, then the intercept."""

    dictionaries: Dictionaries
    curve: np.ndarray

    def probability(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that a text is good. Null is treated as empty, which favours neither dictionary."""
        return map_texts(spark, text_bytes(text_col), self._probabilities, "double")

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` for every row, regardless of its id or text length.

        Duplicate rows get the same score, and a score equal to the threshold is classified as good. Other columns
        are ignored, and empty input gives an empty result.
        """
        return with_prediction(docs, self.probability(docs.sparkSession), threshold)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                self.dictionaries.evidence(texts) @ self.curve[:-1] + self.curve[-1]
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = 3000,
    dictionary_bytes: int = 110_000,
) -> QualityModel:
    """Fit a model on at most ``per_class`` good (1) and bad (0) documents each; see :func:`sample_per_class`.

    This is the only limit on training size: the dictionaries are trained on the deduplicated, untruncated texts
    of the sample. The logistic model is fitted on out-of-fold features of the same texts.
    If either class has no labels, the model predicts the smoothed fraction of good documents for every text.
    """
    content = F.col("content")
    sample = sample_per_class(docs, labels, label, per_class)
    sample = sample.withColumn("fold", F.pmod(F.xxhash64(content), F.lit(_N_FOLDS)))
    hashed_sample = sample.select(F.xxhash64(content), "fold", "label", content)
    examples = sorted(
        {
            (text_hash, fold, class_label, bytes(text))
            for text_hash, fold, class_label, text in hashed_sample.collect()
        }
    )

    def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
        return Dictionaries.train(
            [row[2:] for row in examples if row[1] != held_out_fold], dictionary_bytes
        )

    def compute_out_of_fold_features(fold: int) -> DataFrame:
        features = map_texts(
            docs.sparkSession,
            content,
            train_dictionaries(fold).evidence_lists,
            "array<double>",
        )
        return sample.where(F.col("fold") == fold).select(
            F.concat(features, F.array("label", "weight"))
        )

    rows = sorted(
        row[0]
        for row in reduce(
            DataFrame.union, map(compute_out_of_fold_features, range(_N_FOLDS))
        ).collect()
    )
    training_data = np.array(rows).reshape(-1, 4)
    return QualityModel(
        train_dictionaries(None),
        _fit_platt_scaling(
            training_data[:, :2], training_data[:, 2], training_data[:, 3]
        ),
    )


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes], n_bytes: int) -> bytes:
    if sum(map(len, texts)) < _MIN_TRAINING_BYTES:
        return b"".join(texts)
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    return zstandard.train_dictionary(
        n_bytes, chunks, k=200, d=8, split_point=1, level=_COMPRESSION_LEVEL, dict_id=1
    ).as_bytes()


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(
                len(compress(chunk)) - _FRAME_OVERHEAD_BYTES
                for chunk in _split_into_chunks(text)
            )
            for text in texts
        ],
        float,
    )


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling with Newton's method, smoothing the 0/1 targets to keep the coefficients finite."""
    coefficients = np.append(
        np.zeros(features.shape[1]), prior_log_odds(labels, weights)
    )
    if len(np.unique(labels)) < 2:
        return coefficients
    targets = np.where(
        labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )
    design = np.column_stack([features, np.ones(len(labels))])

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
        )

    for _ in range(50):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.lstsq(
            hessian, design.T @ (weights * (targets - probabilities))
        )[0]
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return coefficients
