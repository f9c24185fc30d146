"""Tests for tokenization and sequence packing, including a lossless round trip of the token IDs."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skylag.llm import queries
from skylag.llm.differencing import assign_balanced_windows, assign_windows_by_capacity
from skylag.llm.packing import assemble_sequences, pack_documents
from skylag.llm.tokenizer import WordEncoder, default_tokenizer_path, encode_texts
from skylag.sources.tables import read_table
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import records

FRAGMENTS = [*" \n\t.,'sa1é÷ \u0085　日", "  ", "'ll", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_contiguous(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert (
            chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
            and chunk["length"] > 0
        )
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=9),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoded = encode_texts(
        default_tokenizer_path(), False, pa.array([text.encode() for text in texts])
    )
    assert [[*np.frombuffer(ids, "<u4"), 0] for ids in encoded.to_pylist()] == [
        encode_with_eos(tokenizer, t) for t in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
    (ids,) = (
        WordEncoder(path, False).encode(pa.array([b"Hello  big, world."])).to_pylist()
    )
    assert (
        list(np.frombuffer(ids, "<u4"))
        == encode_with_eos(Tokenizer.from_file(path), "Hello  big, world.")[:-1]
    )


def test_differencing_matches_known_partitions():
    for lengths, loads in (
        ([8, 7, 6, 5, 4], [14, 16]),
        ([8, 7, 6, 5, 4], [8, 11, 11]),
        ([5, 5, 5, 4, 4, 3, 3, 1], [9, 10, 11]),
    ):
        assert (
            sorted(
                np.bincount(
                    assign_balanced_windows(np.array(lengths), len(loads)), lengths
                )
            )
            == loads
        )


@given(st.integers(0, 10**6), st.integers(1, 40), st.integers(1, 8))
def test_differencing_matches_reference(seed, n_items, n_windows):
    """Compare with naive Karmarkar-Karp on full load lists. Lengths span a wide range to avoid ties."""
    lengths = np.random.default_rng(seed).integers(1, 10**12, n_items)
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    assert (
        sorted(
            np.bincount(assign_balanced_windows(lengths, n_windows), lengths, n_windows)
        )
        == partitions[0]
    )


@given(st.lists(st.integers(1, 100), min_size=1, max_size=60))
def test_window_count_increases_until_loads_fit_capacity(lengths):
    loads = np.bincount(assign_windows_by_capacity(np.array(lengths), 100), lengths)
    assert (
        0 < loads.min()
        and loads.max() <= 100
        and len(loads) <= 2 * sum(lengths) / 100 + 2
    )


def test_packing_round_trips_all_rows(spark, tokenizer, either_plan):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 62),
        (4, "a" + " a" * 63),
        (5, prose(5, 20_000)),
        (6, "日本 <|endoftext|>"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (None, "no id"),
        *((i, prose(i, i)) for i in range(10, 90)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), default_tokenizer_path(), capacity=64
    )
    chunks = records(packed_df)
    sequences = collect_by_id(assemble_sequences(packed_df), "ids", key="sequence_id")
    assert_contiguous(chunks, 64)
    token_ids = {
        sequence_id: np.frombuffer(content, "<u4")
        for sequence_id, content in sequences.items()
    }
    actual = Counter(
        (chunk["doc_id"], chunk["start"] + position, token)
        for chunk in chunks
        for position, token in enumerate(
            token_ids[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
        )
    )
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(encode_with_eos(tokenizer, text))
    )
    assert all(
        chunk["length"] == chunk["doc_tokens"]
        for chunk in chunks
        if chunk["doc_tokens"] <= 64
    )


def test_duplicate_rows_with_null_ids_do_not_skew_groups(spark):
    docs = spark.range(20_000).selectExpr(
        "bigint(NULL) AS doc_id", "'the same' AS text"
    )
    group_counts_df = (
        pack_documents(docs, default_tokenizer_path())
        .groupBy(F.shiftright("sequence_id", 24))
        .count()
    )
    sizes = [row["count"] for row in group_counts_df.collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 4096


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), default_tokenizer_path()).count() == 0


def test_query_covers_all_tokens_with_low_padding(spark, sample_dir, tokenizer):
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    tokens_by_doc = {
        doc_id: np.array(encode_with_eos(tokenizer, text), "<u4")
        for doc_id, text in texts.items()
    }
    chunks = records(queries.packed_sequences(spark, sample_dir))
    packed_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        tokens, start = tokens_by_doc[chunk["doc_id"]], packed_counts[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (start, len(tokens))
        assert chunk["ids_crc32"] == zlib.crc32(
            tokens[start : start + chunk["length"]].tobytes()
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.98 * 1024 * len(assert_contiguous(chunks, 1024))
