"""Detect and redact PII, using fixed rules first and a trained tagger for the rest."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import WordShapeEncoder, add_text_columns
from demandcast.llm.pii_rules import Span, find_rule_spans
from demandcast.llm.pii_tagger import Tagger, TaggerSettings, train_tagger

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
)
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


def fit_tagger(
    examples: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> Tagger:
    """Train on a small table of (text, spans), each span a (kind, start, end) in code points.

    Null spans mean the text has no PII; null texts and incomplete spans are skipped. Larger inputs
    are downsampled by hash to ``settings.max_examples`` rows.
    """
    rows = (
        examples.select("text", "spans")
        .filter(F.length("text") <= settings.max_chars)
        .orderBy(F.xxhash64("text", "spans"))
        .limit(settings.max_examples)
        .collect()
    )

    def parse_spans(spans: Sequence | None) -> list[Span]:
        parsed = (
            Span(span["kind"], span["start"], span["end"])
            for span in spans or ()
            if span
        )
        return [span for span in parsed if None not in span]

    return train_tagger([(text, parse_spans(spans)) for text, spans in rows], settings)


def _detect_spans(
    texts: pa.StringArray, tagger: Tagger, encoder: WordShapeEncoder
) -> list[list[tuple]]:
    """Return each text's (kind, start, end, by_rule) spans, sorted by start."""
    predicted = tagger.tag(texts, encoder)
    # Every rule needs a digit or an at sign.
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False)
    spans_by_row = [[] for _ in range(len(texts))]
    for row in predicted.keys() | set(np.flatnonzero(may_match).tolist()):
        rule_matches = find_rule_spans(texts[row].as_py())
        starts = [span.start for span in rule_matches]
        max_ends = list(accumulate((span.end for span in rule_matches), max, initial=0))
        non_overlapping = [
            s
            for s in predicted.get(row, ())
            if max_ends[bisect_left(starts, s.end)] <= s.start
        ]
        combined = [(*span, True) for span in rule_matches] + [
            (*span, False) for span in non_overlapping
        ]
        spans_by_row[row] = sorted(combined, key=lambda span: span[1])
    return spans_by_row


def with_pii_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: (kind, start, end, by_rule) in code points, sorted by start.

    Includes every span from ``find_rule_spans``, plus the tagger spans that overlap none of them.
    The full text of each row is searched, including duplicates and rows with null ids. A null or
    empty text has no spans, and empty input returns no rows.
    """

    def init_task():
        encoder = WordShapeEncoder()
        return lambda texts: [
            pa.array(_detect_spans(texts, tagger, encoder), _ARROW_SPANS_TYPE)
        ]

    return add_text_columns(docs, {"spans": _SPANS_TYPE}, init_task)


def _mask_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. Everything else is
    unchanged, and a null text stays null.
    """

    def init_task():
        encoder = WordShapeEncoder()

        def mask_batch(texts: pa.StringArray) -> list[pa.Array]:
            text_spans = zip(texts, _detect_spans(texts, tagger, encoder))
            redacted = [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in text_spans
            ]
            return [pa.array(redacted, pa.string())]

        return mask_batch

    wrapped = docs.select(F.struct("*").alias("row"), "text")
    masked = add_text_columns(wrapped, {"masked": "string"}, init_task)
    row = F.col("row").withField("text", F.coalesce("masked", "text"))
    return masked.select(row.alias("row")).select("row.*")
