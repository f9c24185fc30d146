"""Feature hashing for text: words, word stems and, for scripts written without spaces, character bigrams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skylag.llm.batches import flatten_bytes, read_uint64_prefixes, ranges, mix64

# Width of a term hash, in bits.
TERM_BITS = 28
# Word prefixes of these lengths are also terms, so that a model generalizes to unseen inflections.
_STEM_BYTES = (4, 5, 6)
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
# UTF-8 prefixes and byte lengths of Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION_PREFIXES = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))
# Scripts written without spaces between words use three-byte UTF-8 characters.
_WIDE_CHAR_BYTES = 3


class TermOccurrences(NamedTuple):
    """The text index and hash of every term occurrence in a batch, and the word count of each text."""

    text: np.ndarray
    term: np.ndarray
    n_words: np.ndarray


def extract_hashed_terms(texts: pa.Array) -> TermOccurrences:
    """Extract hashed terms from UTF-8 texts. Words are runs of letters and digits, and case is ignored."""
    lowercased = pc.utf8_lower(_decode_utf8(texts))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(lowercased, "", " "))
    is_word_byte = _word_byte_mask(data)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_idx = np.repeat(np.arange(len(texts)), n_words)

    prefixes = read_uint64_prefixes(data, starts, lengths)
    text_indices = [text_idx]
    terms = [_hash_words(data, starts, lengths, prefixes)]
    for n_bytes in _STEM_BYTES:
        has_stem = lengths >= n_bytes
        text_indices.append(text_idx[has_stem])
        terms.append(mix64(prefixes[has_stem] & np.uint64(2 ** (8 * n_bytes) - 1)))
    wide_starts = np.flatnonzero(is_word_byte & (data >> 4 == 0xE))
    bigram_starts = wide_starts[:-1][np.diff(wide_starts) == _WIDE_CHAR_BYTES]
    text_indices.append(np.searchsorted(offsets, bigram_starts, "right") - 1)
    terms.append(
        mix64(
            read_uint64_prefixes(
                data, bigram_starts, np.full(len(bigram_starts), 2 * _WIDE_CHAR_BYTES)
            )
        )
    )
    return TermOccurrences(
        np.concatenate(text_indices),
        (np.concatenate(terms) >> 64 - TERM_BITS).view(np.int64),
        n_words,
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, prefixes: np.ndarray
) -> np.ndarray:
    """Hash each word in full, adding a position-dependent hash for every 8-byte chunk after the first."""
    hashes = mix64(prefixes) + lengths.astype(np.uint64)
    word_idx, chunk_idx = ranges(np.ones_like(lengths), (lengths - 1) // 8)
    chunks = read_uint64_prefixes(
        data, starts[word_idx] + 8 * chunk_idx, lengths[word_idx] - 8 * chunk_idx
    )
    np.add.at(hashes, word_idx, mix64(chunks + mix64(chunk_idx.astype(np.uint64))))
    return mix64(hashes)


def _decode_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = _IS_WORD_BYTE[data]
    for prefix, n_bytes in _PUNCTUATION_PREFIXES:
        matches = np.flatnonzero(data == prefix[0])
        for offset, byte in enumerate(prefix[1:], 1):
            matches = matches[data[matches + offset] == byte]
        mask[matches[:, None] + np.arange(n_bytes)] = False
    return mask
