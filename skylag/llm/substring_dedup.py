"""Substring deduplication across documents, using prefix-partitioned suffix trees.

A full suffix tree would shuffle the corpus fifty times over, so the tree is sparse. It holds only the suffixes that
start at an *anchor*: the n-gram with the smallest hash in a window (its minimizer). Identical windows have their
anchor at the same offset, so every window-length repeat passes through a deep node of this tree.

1. Anchored suffixes are counted by prefix. A suffix whose leading n-gram occurs in only one document cannot be part
   of a repeat, and is pruned before any text is shuffled.
2. Each remaining suffix is partitioned by its shortest prefix whose subtree fits in memory: its first word if that
   is rare enough, otherwise its first two, four or more.
3. Tasks build the subtrees and extract the maximal repeats from their deep nodes; see :mod:`suffix_trees`.
4. A subtree that is too large even with the full n-gram as its prefix is salted into slices. The few windows that no
   slice can resolve are then grouped by their full text, which reduces each subtree to a single node.

Hashes are used only for partitioning. Suffixes are matched by comparing their words.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skylag.llm.batches import (
    slice_by_bytes,
    map_batches,
    map_texts,
    ranges,
    runs,
    mix64,
    slice_by_weight,
    rebatch_by_group,
)
from skylag.llm.documents import deduplicate_by_key, text_bytes
from skylag.llm.suffix_trees import find_repeated_windows
from skylag.operators.joins import lookup_join
from skylag.sources.scratch import checkpoint_to_scratch

# A suffix is shuffled as a passage: ``n_windows`` windows from ``start``, with their anchor at word offset ``anchor``.
_PASSAGES_SCHEMA = "doc_id bigint, start int, n_windows int, anchor int, prefix bigint"
_MATCH_COLUMNS = ["doc_id", "start", "n_windows", "words"]
# A suffix's key starts with a few hash bits for each of these prefix lengths (in words), so that a prefix of the key
# corresponds to a prefix of the suffix. The remaining bits come from the hash of its full leading n-gram.
_PREFIX_WORDS, _BITS_PER_PREFIX = (1, 2, 4), 12
_POSITION_BITS = 30
_WORDS_PER_FOREST = 1 << 19


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, group_words: int = 32_768
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` and the removed ``spans`` per document.

    A word is removed if it is part of a ``window``-word sequence that also occurs in a document with a smaller id.
    Matching is done on the input, so repeats within the first document that contains them are kept. The remaining
    words are joined by single spaces, and a span is a maximal range of word positions from ``start`` to ``end``.
    ``group_words`` limits the size of the subtree that a task builds at once; it does not affect the result.

    A null text has no words, and nothing is removed from texts shorter than a window. Very long texts are read in
    full, and their suffixes are distributed across tasks like any others. Rows with a null id are ignored, rows with
    the same id are deduplicated (see :func:`deduplicate_by_key`), other columns are not read, and empty input gives
    an empty result.
    """
    unique_docs = deduplicate_by_key(docs.select("doc_id", "text"))
    texts = unique_docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("content")
    )
    by_document = _find_repeated_windows(texts, window, group_words).groupBy("doc_id")
    repeats = by_document.agg(
        F.sort_array(F.collect_list(F.struct("start", "n_windows"))).alias("repeats")
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text binary, spans array<struct<start: int, end: int>>"
    deduplicated = map_batches(
        _join_to_compressed_texts(texts, repeats, "left"),
        partial(_remove_repeated_spans, window),
        schema,
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _find_repeated_windows(
    texts: DataFrame, window: int, group_words: int
) -> DataFrame:
    """Return the runs of windows (``doc_id``, ``start``, ``n_windows``) that also occur in an earlier document."""
    suffixes = checkpoint_to_scratch(
        map_batches(
            texts, partial(_extract_anchored_suffixes, window), _PASSAGES_SCHEMA
        )
    )
    assigned = lookup_join(
        suffixes, _assign_subtrees(suffixes, window, group_words), ["prefix"], "inner"
    )
    # The lowest bit of the group key flags groups that hold only one slice of a subtree.
    salted_key = F.xxhash64(
        "subtree", F.pmod(F.xxhash64("doc_id", "start"), F.col("n_slices"))
    )
    group_key = F.shiftleft(salted_key, 1) + (F.col("n_slices") > 1).cast("long")
    passage = F.struct("start", "n_windows", "anchor", group_key)
    doc_passages = assigned.groupBy("doc_id").agg(
        F.collect_list(passage).alias("passages")
    )
    passages = map_batches(
        _join_to_compressed_texts(texts, doc_passages, "inner"),
        partial(_attach_passage_words, window),
        f"{_PASSAGES_SCHEMA}, words binary",
    )
    partitioned = passages.repartition("prefix").sortWithinPartitions("prefix")
    schema = "doc_id bigint, start int, n_windows int, words binary"
    matches = checkpoint_to_scratch(
        map_batches(partitioned, partial(_find_repeats_in_subtrees, window), schema)
    )

    unresolved = matches.where("words IS NOT NULL")
    doc_id_ranges = unresolved.groupBy("words").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    resolved = lookup_join(
        unresolved, doc_id_ranges.where("first < last"), ["words"], "inner"
    ).where("doc_id > first")
    return (
        matches.where("words IS NULL")
        .union(resolved.select(_MATCH_COLUMNS))
        .drop("words")
    )


def _assign_subtrees(suffixes: DataFrame, window: int, group_words: int) -> DataFrame:
    """Return the ``subtree`` and its ``n_slices`` for every leading n-gram that occurs in multiple documents."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    ngrams = suffixes.groupBy("prefix").agg(
        is_shared, F.sum(F.col("n_windows") + window - 1).alias("n_words")
    )
    prefix_bits = [
        *range(
            _BITS_PER_PREFIX,
            _BITS_PER_PREFIX * len(_PREFIX_WORDS) + 1,
            _BITS_PER_PREFIX,
        ),
        64,
    ]
    subtree_keys = F.array(
        *(
            F.xxhash64(F.shiftrightunsigned("prefix", 64 - bits), F.lit(bits))
            for bits in prefix_bits
        )
    )
    candidates = checkpoint_to_scratch(ngrams.where("is_shared")).select(
        "*", F.posexplode(subtree_keys).alias("length", "subtree")
    )
    slice_counts = candidates.groupBy("subtree").agg(
        F.ceil(F.sum("n_words") / group_words).alias("n_slices")
    )
    eligible = lookup_join(
        candidates, slice_counts.where("n_slices > 1"), ["subtree"]
    ).fillna({"n_slices": 1})
    eligible = eligible.where(
        (F.col("n_slices") == 1) | (F.col("length") == len(_PREFIX_WORDS))
    )
    return eligible.groupBy("prefix").agg(
        *(F.min_by(name, "length").alias(name) for name in ("subtree", "n_slices"))
    )


def _join_to_compressed_texts(
    texts: DataFrame, per_document: DataFrame, how: str
) -> DataFrame:
    """Sort-merge join the texts to a table that scales with the corpus, shuffling them as ``compressed``."""
    compressed = map_texts(
        texts.sparkSession, F.col("content"), _compress_texts, "binary"
    )
    return texts.select("doc_id", compressed.alias("compressed")).join(
        per_document.hint("merge"), "doc_id", how
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, texts.to_pylist()), pa.binary()
    )


def _decompress_and_split(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return map(
        bytes.split,
        map(zstandard.ZstdDecompressor().decompress, batch["compressed"].to_pylist()),
    )


def _extract_anchored_suffixes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = max(1, window // 4)
    for batch in batches:
        for chunk in slice_by_bytes(batch["content"]):
            texts = batch["content"][chunk].to_pylist()
            hashes_by_doc = [
                np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
                for text in texts
            ]
            n_words = np.array([len(word_hashes) for word_hashes in hashes_by_doc])
            doc_idx, start = ranges(
                np.zeros_like(n_words), np.maximum(n_words - window + 1, 0)
            )
            if not len(doc_idx):
                continue
            word_hashes, positions = (
                np.concatenate(hashes_by_doc),
                (np.cumsum(n_words) - n_words)[doc_idx] + start,
            )
            ngram_hashes = _hash_ngrams(word_hashes, ngram_size)
            # Pack the position into the low bits, so that a window's minimum hash also gives its first occurrence.
            packed = ngram_hashes << _POSITION_BITS | np.arange(
                len(ngram_hashes), dtype=np.uint64
            )
            minimizers = _reduce_sliding_windows(
                packed, window - ngram_size + 1, np.minimum
            )[positions]
            run_starts, n_windows = runs(minimizers)
            anchor = (minimizers[run_starts] % (1 << _POSITION_BITS)).astype(np.int64)
            key = ngram_hashes[anchor]
            for length in reversed(_PREFIX_WORDS):
                high_bits = (
                    _hash_ngrams(word_hashes, min(length, ngram_size))[anchor]
                    << 64 - _BITS_PER_PREFIX
                )
                key = high_bits | key >> _BITS_PER_PREFIX
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].to_numpy()[doc_idx[run_starts]],
                    "start": start[run_starts].astype(np.int32),
                    "n_windows": n_windows.astype(np.int32),
                    "anchor": (anchor - positions[run_starts]).astype(np.int32),
                    "prefix": key.view(np.int64),
                }
            )


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    return mix64(
        _reduce_sliding_windows(
            word_hashes, ngram_size, lambda left, right: mix64(left) + right
        )
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values by repeatedly combining two overlapping shorter windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _attach_passage_words(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for chunk in slice_by_bytes(input_batch["compressed"]):
            batch = input_batch[chunk]
            start, n_windows, anchor, prefix = batch["passages"].flatten().flatten()
            doc_idx = np.arange(batch.num_rows).repeat(
                pc.list_value_length(batch["passages"]).to_numpy()
            )
            words = list(_decompress_and_split(batch))
            locations = zip(doc_idx.tolist(), start.to_pylist(), n_windows.to_pylist())
            passage_texts = [
                b" ".join(words[row][offset : offset + count + window - 1])
                for row, offset, count in locations
            ]
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "n_windows": n_windows,
                "anchor": anchor,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "prefix": prefix,
                    "words": pa.array(passage_texts, pa.binary()),
                }
            )


def _find_repeats_in_subtrees(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "prefix"):
        starts, lengths = runs(batch["prefix"].to_numpy())
        n_words = np.add.reduceat(
            batch["n_windows"].to_numpy().astype(np.int64) + window - 1, starts
        )
        for groups in slice_by_weight(n_words, _WORDS_PER_FOREST):
            yield from _find_repeats_in_forest(
                batch.slice(starts[groups][0], lengths[groups].sum()), window
            )


def _find_repeats_in_forest(
    passages: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Build several subtrees at once; yield their repeated windows, then the unresolved windows with their words."""
    word_lists = pc.split_pattern(passages["words"], b" ")
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    word_ids = words.dictionary_encode().indices.to_numpy() + 1
    anchors = offsets[:-1] + passages["anchor"].to_numpy()
    passage_idx, positions = ranges(offsets[:-1], passages["n_windows"].to_numpy())
    is_repeat = find_repeated_windows(word_ids, offsets, anchors, doc_ids, window)[
        positions
    ]
    doc_id = doc_ids[passage_idx]
    start = (
        passages["start"].to_numpy()[passage_idx] + positions - offsets[passage_idx]
    ).astype(np.int32)

    run_starts, run_lengths = runs(passage_idx * 2 + is_repeat)
    run_starts, run_lengths = run_starts[is_repeat[run_starts]], run_lengths[
        is_repeat[run_starts]
    ].astype(np.int32)
    yield pa.record_batch(
        [
            doc_id[run_starts],
            start[run_starts],
            run_lengths,
            pa.nulls(len(run_starts), pa.binary()),
        ],
        _MATCH_COLUMNS,
    )

    unresolved = np.flatnonzero(
        ~is_repeat & (passages["prefix"].to_numpy()[passage_idx] % 2 == 1)
    )
    for chunk in slice_by_weight(np.full(len(unresolved), window), _WORDS_PER_FOREST):
        window_idx = unresolved[chunk]
        word_idx = (positions[window_idx, None] + np.arange(window)).ravel()
        windows = pa.ListArray.from_arrays(
            np.arange(len(window_idx) + 1, dtype=np.int32) * window,
            words.take(word_idx),
        )
        window_texts = pc.binary_join(windows, pa.scalar(b" "))
        yield pa.record_batch(
            [
                doc_id[window_idx],
                start[window_idx],
                np.ones(len(window_idx), np.int32),
                window_texts,
            ],
            _MATCH_COLUMNS,
        )


def _remove_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for input_batch in batches:
        for chunk in slice_by_bytes(input_batch["compressed"]):
            batch = input_batch[chunk]
            n_words = []
            n_removed = []
            texts = []
            all_spans = []
            for words, repeats in zip(
                _decompress_and_split(batch), batch["repeats"].to_pylist()
            ):
                spans = _merge_spans(repeats or [], window)
                n_words.append(len(words))
                for start, end in reversed(spans):
                    del words[start:end]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
                all_spans.append(spans)
            counts = {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": n_removed,
            }
            yield pa.record_batch(
                {
                    **counts,
                    "text": pa.array(texts),
                    "spans": pa.array(all_spans, span_type),
                }
            )


def _merge_spans(repeats: list[dict], window: int) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for repeat in repeats:
        start = repeat["start"]
        end = repeat["start"] + repeat["n_windows"] + window - 1
        spans.append(
            (spans.pop()[0], end) if spans and start <= spans[-1][1] else (start, end)
        )
    return spans
