"""Tokenization of full texts with a Hugging Face ``tokenizers`` file."""

import os
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from skylag.llm.batches import to_binary_array, flatten_bytes, map_texts
from skylag.llm.documents import text_bytes
from skylag.llm.word_cache import WordCache

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 500


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def token_ids(
    spark: SparkSession,
    tokenizer_path: str,
    text_col: str = "text",
    specials_as_text: bool = False,
) -> Column:
    """Return a text's token ids as little-endian 32-bit integers, without adding special tokens.

    Null is treated as empty. ``tokenizer_path`` must be readable from every executor. With
    ``specials_as_text``, special token strings that appear in a text are encoded as ordinary text.
    """
    return map_texts(
        spark,
        text_bytes(text_col),
        partial(encode_texts, tokenizer_path, specials_as_text),
        "binary",
    )


class WordEncoder:
    """Encodes each distinct word once, and caches a bounded number of words across batches."""

    def __init__(self, path: str, specials_as_text: bool):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_level_encoding(self._tokenizer)
        self._known = WordCache(_MAX_CACHED_WORDS)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = (
            np.sort(np.concatenate([text_offsets, _find_word_boundaries(data)]))
            if self._by_word
            else text_offsets
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids,
            (
                id_offsets[np.searchsorted(word_offsets, text_offsets)]
                if self._by_word
                else id_offsets
            ),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cached = self._known.get(words)
        is_missing = cached.is_null()
        missing = words.filter(is_missing)
        if not len(missing):
            return cached
        starts = range(0, len(missing), _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [
                self._encoded(missing[start : start + _WORDS_PER_CALL])
                for start in starts
            ]
        )
        self._known.add(missing, ids)
        return pc.replace_with_mask(cached, is_missing, ids)

    def _encoded(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return to_binary_array(
            ids.values.to_numpy().view(np.uint8), ids.offsets.to_numpy() * ID_BYTES
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str, specials_as_text: bool) -> WordEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path, specials_as_text)


def encode_texts(path: str, specials_as_text: bool, texts: pa.Array) -> pa.Array:
    """Compute :func:`token_ids` for a batch of UTF-8 texts inside a task."""
    return _get_encoder(path, specials_as_text).encode(texts)


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens never span a word and the whitespace after it, as in byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        is_byte_level
        and tokenizer.normalizer is None
        and not any(
            set(token.content) & set(" .,") or token.rstrip for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level regex always splits: at a space after a visible character, and at a
    period or comma after a letter. Characters longer than two bytes are skipped, since some are whitespace.
    """
    candidates = (
        np.flatnonzero(
            (data[2:] == ord(" ")) | (data[2:] == ord(".")) | (data[2:] == ord(","))
        )
        + 2
    )
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    after_visible = ((prev > 0x20) & (prev < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    after_letter = ((prev >= ord("a")) & (prev <= ord("z"))) | (
        (prev2 == 0xC3) & (prev >= 0xA0) & (prev != 0xB7)
    )
    return candidates[
        np.where(data[candidates] == ord(" "), after_visible, after_letter)
    ]
