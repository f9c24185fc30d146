"""Tests for the quality and toxicity classifiers, evaluated on held-out labels. All data is synthetic."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from skylag.llm import queries
from skylag.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    score_feature_interactions,
)
from skylag.llm.labelled import sample_per_class
from skylag.llm.quality import fit_quality_model
from skylag.llm.terms import extract_hashed_terms
from skylag.llm.toxicity import fit_toxicity_model
from skylag.sources.tables import read_table
from tests.llm.corpus import collect_by_id, documents, prose

LABELS_DDL = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_held_out_accuracy(spark, query, label, least_recall):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = (
        query(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .toPandas()
    )
    assert (
        len(scores) == read_table(spark, data_dir, "documents").count()
        and scores.score.between(0, 1).all()
    )
    held_out = scores[scores.held_out].dropna(subset=label)
    assert (held_out.predicted == held_out[label]).mean() > 0.975
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > least_recall
    assert ((held_out.score - held_out[label]) ** 2).mean() < 0.02


@pytest.mark.parametrize(
    ("query", "fold", "n_folds"),
    [(queries.quality_scores, 2, 4), (queries.toxicity_scores, 0, 5)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, fold, n_folds
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
    flipped_labels = {
        name: F.when(is_held_out, 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    read_table(spark, sample_dir, "labels").withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_by_id(query(spark, str(tmp_path)), "score") == pytest.approx(
        collect_by_id(query(spark, sample_dir), "score")
    )


def test_learns_term_interactions_that_linear_model_misses(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(2400):
        insult, group = rng.randrange(2), rng.randrange(2)
        injected_phrase = (
            f"{('grubby', 'dreary')[insult]} {('gnomes', 'trolls')[group]}"
            if doc_id % 2
            else ""
        )
        rows.append((doc_id, f"{prose(doc_id, 10)} {injected_phrase}"))
        labels.append((doc_id, None, int(bool(injected_phrase) and insult == group)))
    docs_df = documents(spark, rows)
    train_labels_df = spark.createDataFrame(labels[:2000], LABELS_DDL)

    def compute_accuracy(n_factors):
        predicted = collect_by_id(
            fit_toxicity_model(docs_df, train_labels_df, n_factors=n_factors).score(
                docs_df
            ),
            "predicted",
        )
        return np.mean(
            [predicted[doc_id] == toxic for doc_id, _, toxic in labels[2000:]]
        )

    assert compute_accuracy(4) > 0.98 and compute_accuracy(0) < 0.9


@pytest.mark.parametrize(
    "others", [("dreary", "trolls"), ("", "")], ids=["four_words", "two_words"]
)
def test_learns_term_interactions_without_marginal_signal(spark, others):
    """Use long texts in which each word is equally frequent in both classes."""
    rows, labels = [], []
    for doc_id in range(2400):
        insult, group = divmod(doc_id % 4, 2)
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, 150)} {('grubby', others[0])[insult]} {('gnomes', others[1])[group]}",
            )
        )
        labels.append((doc_id, None, int(insult == group)))
    docs_df = documents(spark, rows)
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels[:2000], LABELS_DDL)
    )
    scores = collect_by_id(model.score(docs_df), "score")
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == toxic for doc_id, _, toxic in labels[2000:]]
        )
        > 0.97
    )
    assert all(
        scores[doc_id] == pytest.approx(reference_toxicity(model, text))
        for doc_id, text in rows[-4:]
    )


def reference_toxicity(model, text):
    """Compute the toxicity score by explicitly summing the linear and pairwise interaction terms."""
    words, fm = text.split(), model.machine
    term_counts = Counter(
        term
        for word in words
        for term in extract_hashed_terms(pa.array([word.encode()])).term
    )
    features = {
        index: model.terms.scales[index]
        * math.log2(1 + term_counts[term] / math.sqrt(1 + len(words) / 200))
        for index, term in enumerate(model.terms.hashes)
        if term in term_counts
    }
    linear_sum = sum(fm.weights[index] * value for index, value in features.items())
    interaction_sum = sum(
        fm.factors[a] @ fm.factors[b] * features[a] * features[b]
        for a, b in combinations(features, 2)
    )
    return 1 / (1 + math.exp(-fm.bias - linear_sum - interaction_sum))


def test_quality_model_trains_on_full_texts_and_matches_reference(spark):
    """The classes differ only in a short span within long texts."""
    filler = prose(0, 1500)
    rows = [
        (
            n,
            f"{filler} {prose(n, 60, 30).replace('w', ('junk', 'prose')[n % 2])} {filler}",
        )
        for n in range(100)
    ]
    docs_df = documents(spark, [*rows, (100, "")])
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame([(n, n % 2, None) for n in range(80)], LABELS_DDL),
    )
    scores = collect_by_id(model.score(docs_df), "score")
    assert all((scores[n] >= 0.5) == n % 2 for n in range(80, 100))

    def get_compressed_size(dictionary, text):
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return sum(
            len(compressor.compress(text[offset : offset + 256].encode())) - 9
            for offset in range(0, len(text), 256)
        )

    for doc_id, text in [*rows[-2:], (100, "")]:
        good_size = get_compressed_size(model.dictionaries.good, text)
        bad_size = get_compressed_size(model.dictionaries.bad, text)
        log_odds = model.curve @ [
            (bad_size - good_size) / (len(text) + 64),
            (good_size + 32) / (len(text) + 64),
            1,
        ]
        assert scores[doc_id] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_dictionary_training_handles_repetitive_texts(spark):
    docs_df = documents(spark, [(1, "a" * 100_000), (2, "ab " * 6000)])
    model = fit_quality_model(
        docs_df, spark.createDataFrame([(1, 0, 0), (2, 1, 0)], LABELS_DDL)
    )
    assert all(
        0 <= score <= 1
        for score in collect_by_id(model.score(docs_df), "score").values()
    )


def test_gradients_and_interaction_scores_match_reference():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(30, 5)) * (rng.random((30, 5)) < 0.6)
    labels = rng.integers(0, 2, 30)
    rows = SparseRows(30, *np.nonzero(dense), dense[dense != 0])
    sample_weights = rng.random(30)
    params = rng.normal(size=16)

    def build_model(theta):
        return FactorizationMachine(theta[0], theta[1:6], theta[6:].reshape(5, 2))

    def loss(theta):
        return sample_weights @ (
            np.logaddexp(0, build_model(theta).log_odds(rows))
            - labels * build_model(theta).log_odds(rows)
        )

    gradients = np.concatenate(
        [
            grad.ravel()
            for grad in build_model(params).gradients(rows, labels, sample_weights)
        ]
    )
    assert gradients == pytest.approx(
        [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in np.eye(16) * 1e-6
        ]
    )

    residuals = rng.normal(size=30)
    pair_residuals = [
        [residuals[dense[:, a] * dense[:, b] != 0] for b in range(5) if b != a]
        for a in range(5)
    ]
    expected = [
        max(r.sum() ** 2 / (r @ r + 2) for r in feature_residuals)
        for feature_residuals in pair_residuals
    ]
    assert score_feature_interactions(rows, residuals, 5, 2) == pytest.approx(expected)


def test_term_hashes_use_every_byte_and_unspaced_scripts_share_terms():
    texts = [
        "a" * 40,
        "a" * 20 + "b" + "a" * 19,
        "a" * 12 + "b" + "a" * 27,
        "今天他们说地精很脏",
        "我看到地精",
    ]
    result = extract_hashed_terms(pa.array([text.encode() for text in texts]))
    terms = [frozenset(result.term[result.text == i]) for i in range(len(texts))]
    assert len(set(terms[:3])) == 3 and len(terms[3] & terms[4]) == 1


def test_rare_words_in_long_texts_do_not_displace_predictive_term(spark):
    rows = [
        (doc_id, prose(doc_id, 20) + " grubby grubby" * (doc_id < 6))
        for doc_id in range(200)
    ]
    rows += [(200 + i, prose(1000, 5000)) for i in range(3)]
    labels_df = spark.createDataFrame(
        [(doc_id, None, int(not 6 <= doc_id < 200)) for doc_id, _ in rows], LABELS_DDL
    )
    model = fit_toxicity_model(documents(spark, rows), labels_df)
    assert set(model.terms.hashes[model.terms.scales > 0.5]) == set(
        extract_hashed_terms(pa.array([b"grubby"])).term
    )
    unseen_df = documents(
        spark, [(1, f"{prose(300, 20)} grubby grubby"), (2, prose(301, 20))]
    )
    assert collect_by_id(model.score(unseen_df), "predicted") == {1: 1, 2: 0}


def test_empty_vocabulary_gives_neutral_scores(spark):
    docs_df = documents(spark, [(1, None), (2, "!")])
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame([(1, None, 0), (2, None, 1)], LABELS_DDL)
    )
    assert collect_by_id(model.score(docs_df), "score") == {1: 0.5, 2: 0.5}


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(0.5, rng.normal(size=6), rng.normal(size=(6, 3)))
    dense = rng.normal(size=(9, 6)) * (rng.random((9, 6)) < 0.5)
    interaction_sum = sum(
        dense[:, i] * dense[:, j] * (fm.factors[i] @ fm.factors[j])
        for i, j in combinations(range(6), 2)
    )
    rows = SparseRows(9, *np.nonzero(dense), dense[np.nonzero(dense)])
    assert fm.log_odds(rows) == pytest.approx(
        0.5 + dense @ fm.weights + interaction_sum
    )


def test_terms_ignore_case_and_punctuation_and_share_stems():
    texts = [
        "“ÉLAN”, grumbling!".encode(),
        "élan grumbling".encode(),
        b"grumbled",
        b"",
        b"\xff\xc2",
    ]
    result = extract_hashed_terms(pa.array(texts))
    terms = [set(result.term[result.text == i]) for i in range(len(texts))]
    assert list(result.n_words) == [2, 2, 1, 0, 1]
    assert terms[0] == terms[1] and len(terms[1] & terms[2]) == 3


def test_sample_is_capped_per_class_and_reweighted(spark):
    docs_df = documents(spark, [(doc_id, "x") for doc_id in (*range(100), 0, None)])
    labels = [(doc_id, int(doc_id < 5), 0) for doc_id in range(100)] + [
        (0, 0, 0),
        (None, 1, 0),
        (7, None, 0),
        (8, 2, 0),
    ]
    sample_df = sample_per_class(
        docs_df, spark.createDataFrame(labels, LABELS_DDL), "quality", per_class=10
    )
    assert sorted(
        map(tuple, sample_df.groupBy("label", "weight").count().collect())
    ) == [(0, 9.5, 10), (1, 1.0, 5)]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1, 1), (2, 1, 1)],
        [(1, 0, 0), (2, 1, 1), (3, 0, 0), (4, 1, None), (9, 1, 1)],
    ],
)
def test_scores_edge_case_rows_with_any_label_set(spark, fit, labels):
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a b"),
            (3, "a b"),
            (None, "a b"),
            (4, prose(4, 200_000)),
        ],
    )
    model = fit(docs_df, spark.createDataFrame(labels, LABELS_DDL))
    scores = [row.score for row in model.score(docs_df).collect()]
    assert len(scores) == 6 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3] == scores[4]
    assert model.score(documents(spark, [])).count() == 0
