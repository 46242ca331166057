"""Rule-based quality filtering using text statistics and similarity to a trusted corpus.

Everything runs as built-in Spark expressions. Method: Xie et al., "Data selection for language
models via importance resampling" (2023), with a threshold in place of the resampling.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import with_struct_fields
from demandcast.llm.text import (
    WORD_PATTERN,
    evaluate_once,
    extract_matches,
    text_or_empty,
    window_starts,
)
from demandcast.settings import require_positive

# A token is a run of letters and digits, or a run of other non-whitespace characters.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WORDS = 5

# Log ratios are fixed-point integers, so their sums do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000

_STATISTICS_SCHEMA = dict.fromkeys(
    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "bigint"
)
_LOG_RATIO_SCHEMA = {"n_grams": "bigint", "log_ratio": "double"}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated passages. The mean log ratio of the text's unigrams and bigrams, hashed into
    ``buckets``, must also reach ``min_log_ratio``. The default drops texts whose n-grams are on
    average more than about 14% less likely in the trusted corpus than in the raw corpus.

    Trusted counts are smoothed with an average of ``smoothing`` pseudo-counts per bucket, following
    the raw corpus distribution. A small trusted corpus therefore gives log ratios near 0, and an
    empty one gives exactly 0.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.15
    buckets: int = 16_384
    smoothing: int = 4

    def __post_init__(self) -> None:
        require_positive(buckets=self.buckets, smoothing=self.smoothing)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any repeated five-word window. Windows are compared by hash."""

    def hash_window(start: Column) -> Column:
        return F.xxhash64(*(words[start + offset] for offset in range(_REPEAT_WORDS)))

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, index + offset)["hash"] for offset in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + _REPEAT_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_unique, 0).otherwise(
            evaluate_once(F.sort_array(windows), count_covered_words)
        )

    return evaluate_once(
        F.transform(window_starts(words, _REPEAT_WORDS), hash_window), count_from_hashes
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns, all 0 for a null or empty text.

    - ``n_words``: words in the text.
    - ``word_chars``: characters in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeated five-word windows, including the first occurrence.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            _count_repeated_words(words),
        )
        return F.struct(
            *(
                n.cast("bigint").alias(name)
                for n, name in zip(counts, _STATISTICS_SCHEMA)
            )
        )

    return with_struct_fields(
        docs,
        evaluate_once(extract_matches(text, WORD_PATTERN), compute_statistics),
        _STATISTICS_SCHEMA,
    )


def _ngram_hashes() -> Column:
    """Return the hashes of all unigrams and bigrams in the text."""

    def append_bigrams(unigrams: Column) -> Column:
        starts = window_starts(unigrams, 2)
        return F.concat(
            unigrams,
            F.transform(starts, lambda i: F.hash(unigrams[i], unigrams[i + 1])),
        )

    return evaluate_once(
        F.transform(
            extract_matches(text_or_empty(), _TOKEN_PATTERN), lambda t: F.hash(t)
        ),
        append_bigrams,
    )


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, rules: QualityRules
) -> list[int]:
    """Compute log(trusted probability / raw probability) per bucket over both full corpora.

    N-gram counts are aggregated map-side, so each task shuffles at most ``buckets`` rows.
    """

    def explode_ngrams(docs: DataFrame, is_trusted: bool) -> DataFrame:
        # Same values as ``_ngram_hashes``, one per row. Unlike array lambdas, this uses codegen.
        tokens, position = F.col("tokens"), F.col("place")
        positions = F.explode(
            F.when(F.size(tokens) > 0, F.sequence(F.lit(0), 2 * F.size(tokens) - 2))
        )
        token_hash, next_hash = (
            F.hash(F.get(tokens, F.shiftright(position, 1) + offset))
            for offset in (0, 1)
        )
        ngram_hash = F.when(position % 2 == 0, token_hash).otherwise(
            F.hash(token_hash, next_hash)
        )
        return (
            docs.select(
                extract_matches(text_or_empty(), _TOKEN_PATTERN).alias("tokens")
            )
            .withColumn("place", positions)
            .select(ngram_hash.alias("gram"), F.lit(is_trusted).alias("side"))
        )

    bucket_counts = (
        explode_ngrams(trusted_docs, True)
        .unionByName(explode_ngrams(raw_docs, False))
        .groupBy(F.pmod("gram", F.lit(rules.buckets)))
        .agg(F.count_if("side"), F.count_if(~F.col("side")))
        .collect()
    )
    trusted_counts = [0] * rules.buckets
    raw_counts = [1] * rules.buckets
    for bucket, trusted_count, raw_count in bucket_counts:
        trusted_counts[bucket] += trusted_count
        raw_counts[bucket] += raw_count
    prior = rules.smoothing * rules.buckets
    trusted_total = sum(trusted_counts) + prior
    raw_total = sum(raw_counts)
    return [
        round(
            _FIXED_POINT_SCALE
            * math.log((count * raw_total / raw_count + prior) / trusted_total)
        )
        for count, raw_count in zip(trusted_counts, raw_counts)
    ]


def with_log_ratio(docs: DataFrame, log_ratios: list[int]) -> DataFrame:
    """Add the ``n_grams`` count and mean ``log_ratio``, which is 0 for a text with no n-grams."""
    ratio_lookup = F.split(F.lit(",".join(map(str, log_ratios))), ",").cast(
        "array<bigint>"
    )

    def add_log_ratio(acc: Column, ngram: Column) -> Column:
        return acc + ratio_lookup[F.pmod(ngram, F.lit(len(log_ratios)))]

    def score_ngrams(ngrams: Column) -> Column:
        size = F.size(ngrams).cast("bigint")
        mean = F.aggregate(ngrams, F.lit(0).cast("bigint"), add_log_ratio) / F.greatest(
            size, F.lit(1)
        )
        return F.struct(
            size.alias("n_grams"), (mean / _FIXED_POINT_SCALE).alias("log_ratio")
        )

    return with_struct_fields(
        docs, evaluate_once(_ngram_hashes(), score_ngrams), _LOG_RATIO_SCHEMA
    )


def select_trusted_documents(
    docs: DataFrame, ids: DataFrame, broadcast_threshold: int = 2_000_000
) -> DataFrame:
    """Select the documents listed in ``ids``, for use as the trusted corpus.

    Up to ``broadcast_threshold`` ids are broadcast. Larger sets require one shuffle of the texts.
    """
    ids = ids.select("doc_id")
    return docs.join(
        F.broadcast(ids) if ids.count() <= broadcast_threshold else ids,
        "doc_id",
        "semi",
    )


def apply_quality_rules(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the text statistics, ``n_grams``, ``log_ratio``, ``base_failed`` and ``kept``.

    ``docs`` is the raw corpus and ``trusted_docs`` is any table of reference texts. Both should
    have the same language mix, since languages underrepresented in ``trusted_docs`` are penalised.

    Every row is scored on its full text, including duplicates and rows with null ids. Null and
    empty texts fail the base rules, and a ratio equal to the threshold passes. Empty input returns
    no rows.
    """
    scored = with_log_ratio(
        with_text_statistics(docs), fit_log_ratios(trusted_docs, docs, rules)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    meets_min_ratio = F.col("log_ratio") >= rules.min_log_ratio
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & meets_min_ratio}
    )
