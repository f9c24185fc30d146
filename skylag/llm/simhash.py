"""Detect near-duplicate documents using 64-bit SimHash fingerprints."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skylag.llm.batches import map_texts
from skylag.llm.components import connected_components
from skylag.llm.documents import deduplicate_by_key, text_bytes, exclude_documents
from skylag.llm.pigeonhole import N_BITS, find_hamming_links
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure
from skylag.sources.scratch import checkpoint_to_scratch

_SEED = 42
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def fingerprint(
    spark: SparkSession, shingle_words: int = 3, text_col: str = "text"
) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lower-cased, and each shingle of ``shingle_words`` consecutive words is hashed with
    XXH64; a text with fewer words is a single shingle. A bit is set if it is set in more than half of the
    hashes, so null text or text without words has fingerprint 0.
    """
    return map_texts(
        spark,
        text_bytes(text_col),
        partial(_compute_fingerprints, shingle_words),
        "bigint",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and the search is
    exact. Each distinct fingerprint is searched once, however many documents share it. Null and empty
    texts are linked like any other. Rows with a null id are dropped and duplicate ids count once (see
    :func:`deduplicate_by_key`). Other columns are ignored, and empty input gives an empty result.
    """
    unique_docs = deduplicate_by_key(docs.select("doc_id", "text"))
    doc_fingerprints = checkpoint_to_scratch(
        unique_docs.select(
            "doc_id", fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = checkpoint_and_measure(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("id"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        find_hamming_links(distinct_fingerprints, max_distance)
    )
    with_components = lookup_join(
        distinct_fingerprints.rows, components.withColumnRenamed("node", "id"), ["id"]
    )
    duplicate_lookup = with_components.where("n > 1 OR component IS NOT NULL").select(
        "fingerprint", F.coalesce("component", "id").alias("first")
    )
    return lookup_join(doc_fingerprints, duplicate_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per connected component, the document with the smallest id, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words, max_distance).where(
            "doc_id != component_id"
        ),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), N_BITS), bool)
    for row_index, text in enumerate(texts.to_pylist()):
        bit_counts = np.zeros(N_BITS, np.int64)
        n_shingles = 0
        for hashes in _iter_shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, N_BITS
            )
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
            n_shingles = n_shingles + len(hashes)
        majority_bits[row_index] = bit_counts > n_shingles // 2
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield a text's shingle hashes one word-aligned chunk at a time, to bound memory use on long texts."""

    def hash_shingles(n_words: int) -> np.ndarray:
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(n_words))))
        return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")

    words, is_short = [], True
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        is_short = is_short and len(words) < shingle_words
        yield hash_shingles(shingle_words)
    if is_short:
        yield hash_shingles(len(words))
