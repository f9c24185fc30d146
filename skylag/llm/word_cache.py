"""A cache of word encodings, backed by fixed-size flat arrays and queried in batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.batches import (
    to_binary_array,
    flatten_bytes,
    read_uint64_prefixes,
    mix64,
)

_MAX_WORD_BYTES = 32
_SLOTS_PER_WORD = 4
_WORD_BYTES = 12
_VALUE_BYTES = 20


class WordCache:
    """A map from byte strings to byte strings that holds about ``n_words`` entries and is cleared when full.

    The hash only selects a slot. Words are compared in full, so a collision causes a cache miss, never a wrong
    value. A slot keeps the first word inserted into it, which is usually the more frequent one.
    """

    def __init__(self, n_words: int):
        self._slots = np.zeros(n_words * _SLOTS_PER_WORD, np.int32)
        self._words = _ByteStringBuffer(n_words, n_words * _WORD_BYTES)
        self._values = _ByteStringBuffer(n_words, n_words * _VALUE_BYTES)

    def get(self, words: pa.Array) -> pa.Array:
        """Return the cached value for each word, or null on a miss."""
        entries = self._slots[self._slot_of(words)]
        entries = pa.array(entries - 1, mask=entries == 0)
        return self._values.take(
            pc.if_else(pc.equal(self._words.take(entries), words), entries, None)
        )

    def add(self, words: pa.Array, values: pa.Array) -> None:
        """Cache the words that are within the length limit and hash to a free slot."""
        slots, indices = np.unique(self._slot_of(words), return_index=True)
        is_cacheable = (self._slots[slots] == 0) & (
            pc.binary_length(words).to_numpy()[indices] <= _MAX_WORD_BYTES
        )
        slots = slots[is_cacheable]
        words = words.take(indices[is_cacheable])
        values = values.take(indices[is_cacheable])
        if self._words.has_room(words) and self._values.has_room(values):
            self._slots[slots] = self._words.size + 1 + np.arange(len(slots))
            self._words.extend(words)
            self._values.extend(values)
        else:
            self._slots[:] = self._words.size = self._values.size = 0

    def _slot_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        head = read_uint64_prefixes(data, offsets[:-1], lengths)
        tail = read_uint64_prefixes(
            data, np.maximum(offsets[1:] - 8, offsets[:-1]), lengths
        )
        return (
            mix64(mix64(head) + tail + lengths.astype(np.uint64)) % len(self._slots)
        ).astype(np.int64)


class _ByteStringBuffer:
    """An appendable list of byte strings backed by fixed-size buffers."""

    def __init__(self, n_strings: int, n_bytes: int):
        self._data = np.zeros(n_bytes, np.uint8)
        self._bounds = np.zeros(n_strings + 1, np.int32)
        self.size = 0

    def take(self, indices: pa.Array) -> pa.Array:
        return to_binary_array(self._data, self._bounds[: self.size + 1]).take(indices)

    def has_room(self, strings: pa.Array) -> bool:
        n_bytes = int(self._bounds[self.size]) + len(flatten_bytes(strings)[0])
        return self.size + len(strings) < len(self._bounds) and n_bytes <= len(
            self._data
        )

    def extend(self, strings: pa.Array) -> None:
        data, offsets = flatten_bytes(strings)
        start = self._bounds[self.size]
        self._data[start : start + len(data)] = data
        self._bounds[self.size : self.size + len(offsets)] = start + offsets
        self.size += len(strings)
