"""Detect and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds every anchor: at-signs, digits, URL schemes and keywords such as
``IBAN``. Parsers run only at those positions, expanding each anchor to a full match and validating it.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import cache, partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import map_texts
from skylag.llm.documents import text_bytes
from skylag.llm.identifiers import CONTEXT_RULES, BASIC_RULES

_RULES = (*BASIC_RULES, *CONTEXT_RULES)
BASIC_PII_KINDS = tuple(rule.kind for rule in BASIC_RULES)
PII_KINDS = tuple(rule.kind for rule in _RULES)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_personal_data(
    docs: DataFrame, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) for each row.

    Offsets are in code points, with ``end`` exclusive. Spans are sorted by kind in :data:`PII_KINDS` order, then
    by start. Spans of the same kind are the leftmost non-overlapping matches; spans of different kinds may
    overlap. A candidate that fails validation is dropped, and its substrings are not retried.

    Texts are never truncated, and null or empty text has no spans. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input gives an empty result.
    """
    scan_fn = partial(_scan_batch, _known(kinds))
    spans = map_texts(
        docs.sparkSession,
        text_bytes(),
        scan_fn,
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all other columns.

    Overlapping spans are merged into one placeholder, named after the first. Null text stays null. See
    :func:`find_personal_data` for the matching rules.
    """
    redacted = map_texts(
        docs.sparkSession, text_bytes(), partial(_redact_batch, _known(kinds)), "string"
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def filter_spans_by_kind(spans: Column, kinds: Collection[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", *(span[field] for field in Span._fields)),
        ),
        ",",
    )


def scan_text(content: bytes, kinds: tuple[str, ...] = PII_KINDS) -> list[Span]:
    """Return the PII spans in a UTF-8 text. Anchor matching lower-cases ASCII only, which preserves offsets."""
    text = content.decode(errors="replace")
    min_starts, matches = [0] * len(_RULES), []
    for last_index, (length, rule_ids) in _build_automaton(kinds).iter(
        content.lower().decode(errors="replace")
    ):
        start = last_index + 1 - length
        for rule_id in rule_ids:
            if start >= min_starts[rule_id] and (
                parsed := _RULES[rule_id].parse(
                    text, start, last_index + 1, min_starts[rule_id]
                )
            ):
                min_starts[rule_id] = parsed.end
                if parsed.is_valid:
                    matches.append((rule_id, parsed.start, parsed.end))
    return [
        Span(PII_KINDS[rule_id], start, end) for rule_id, start, end in sorted(matches)
    ]


def _known(kinds: Collection[str]) -> tuple[str, ...]:
    if not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(
            f"The kinds to look for must be some of {PII_KINDS}, not {kinds}"
        )
    return tuple(kinds)


@cache
def _build_automaton(kinds: tuple[str, ...]) -> ahocorasick.Automaton:
    rule_ids_by_anchor = defaultdict(list)
    for rule_id, rule in enumerate(_RULES):
        for anchor in rule.anchors if rule.kind in kinds else ():
            rule_ids_by_anchor[anchor].append(rule_id)
    automaton = ahocorasick.Automaton()
    for anchor, rule_ids in rule_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), rule_ids))
    automaton.make_automaton()
    return automaton


def _scan_batch(kinds: tuple[str, ...], texts: pa.Array) -> pa.Array:
    return pa.array(
        [scan_text(content, kinds) for content in texts.to_pylist()], _SPANS_TYPE
    )


def _redact_batch(kinds: tuple[str, ...], texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            "".join(_iter_redacted_parts(content, kinds))
            for content in texts.to_pylist()
        ],
        pa.string(),
    )


def _iter_redacted_parts(content: bytes, kinds: tuple[str, ...]) -> Iterator[str]:
    text, cursor = content.decode(errors="replace"), 0
    for span in sorted(scan_text(content, kinds), key=lambda span: span.start):
        if span.start >= cursor:
            yield f"{text[cursor : span.start]}[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    yield text[cursor:]
