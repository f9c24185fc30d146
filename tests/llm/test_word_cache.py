"""Tests for the word cache: a lookup may miss, but must never return another word's value."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skylag.llm.word_cache import WordCache


def binary(strings):
    return pa.array(strings, pa.binary())


@settings(deadline=None)
@given(
    st.lists(st.lists(st.binary(max_size=40), max_size=12), max_size=12),
    st.sampled_from([1, 8, 100]),
)
def test_lookup_returns_correct_value_or_none(batches, capacity):
    cache = WordCache(capacity)
    for words in batches:
        cache.add(binary(words), binary([word[::-1] for word in words]))
        lookup_words = [word for batch in batches for word in batch]
        assert all(
            value in (None, word[::-1])
            for word, value in zip(
                lookup_words, cache.get(binary(lookup_words)).to_pylist()
            )
        )


def test_distinguishes_words_with_same_prefix_and_suffix():
    cache = WordCache(100)
    words = binary([b"12345678a12345678", b"12345678b12345678"])
    cache.add(words, binary([b"a", b"b"]))
    assert cache.get(words).to_pylist() == [b"a", None]


def test_full_cache_evicts_entries_for_new_words():
    cache = WordCache(1000)
    for vocabulary_id in range(10):
        words = binary([b"%d-%d" % (vocabulary_id, i) for i in range(400)])
        for _ in range(3):
            cache.add(words, words)
        assert cache.get(words).null_count < 120
