"""Nearest-centroid language identification with several centroids per language.

Each text is encoded as a unit vector of TF-IDF weights over its hashed character n-grams. Each
language's training vectors are clustered by spherical k-means (Dhillon and Modha, 2001), so its
styles and scripts need not share one centroid. A text far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import (
    all_characters,
    add_text_columns,
    code_points,
    lengths_to_offsets,
    reduce_segments,
    slices,
)
from demandcast.llm.learning import SampleLimits, sample_texts
from demandcast.llm.tables import write_and_reload

UNDETERMINED = "und"

_COLUMNS = {
    "lang_pred": "string",
    "score": "double",
    "rejected": "boolean",
    "n_letters": "bigint",
}

# Texts of 2^b up to 2^(b+1) letters form length band b.
_NUM_LENGTH_BANDS = 32
_SLICE_ROWS = 128
_HASH_FACTOR = np.uint32(0x9E3779B1)

# The median, and the quantile that lies one standard deviation above it in a normal distribution.
_QUANTILES = (0.5, 0.8413)


@dataclass(frozen=True)
class LanguageSettings:
    """Feature hashing, clustering and rejection settings.

    N-grams of up to ``longest_gram`` characters are hashed into ``2 ** hash_bits`` buckets.

    Short texts are far from every centroid, so a text is compared with training texts of the same
    language and length. It is rejected if its cosine similarity is under ``reject_share`` of their
    median and also more than ``reject_deviations`` standard deviations below it. The deviation is
    estimated above the median, so low-scoring outliers do not inflate it.
    """

    longest_gram: int = 3
    hash_bits: int = 13
    centroids: int = 4
    iterations: int = 10
    reject_share: float = 0.5
    reject_deviations: float = 4.0
    sample: SampleLimits = SampleLimits(texts=2000)


class NgramCounter:
    """Counts the n-grams of lowercased texts, collapsing each run of non-letters to one space."""

    def __init__(self, settings: LanguageSettings) -> None:
        self._settings = settings
        self._is_letter = np.strings.isalpha(all_characters())

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram counts of shape (n_texts, n_buckets) and each text's letter count."""
        bits = self._settings.hash_bits
        padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        codes, offsets = code_points(padded)
        is_letter = self._is_letter.take(codes)
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        n_letters, lengths = (
            reduce_segments(np.add, x.astype("i4"), offsets)
            for x in (is_letter, keep_mask)
        )
        characters = np.where(is_letter, codes, 32)[keep_mask]
        ends = lengths_to_offsets(lengths)[1:]
        row_offsets = np.repeat(np.arange(len(texts), dtype=np.uint32) << bits, lengths)

        discard_index = len(texts) << bits
        flat_indices = np.empty((self._settings.longest_gram, len(characters)), np.intp)
        hashes = np.zeros_like(characters)
        for shift, ngram_indices in enumerate(flat_indices):
            hashes = (
                hashes ^ (hashes >> 15) ^ np.roll(characters, -shift)
            ) * _HASH_FACTOR
            ngram_indices[:] = row_offsets | hashes >> (32 - bits)
            for end_offset in range(1, shift + 1):
                ngram_indices[ends[lengths >= end_offset] - end_offset] = discard_index
        counts = np.bincount(flat_indices.ravel(), minlength=discard_index + 1)[
            :discard_index
        ]
        return counts.reshape(len(texts), -1), n_letters.astype(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None]


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return unit TF-IDF vectors. Square-root scaling keeps one repeated word from dominating."""
    return _l2_normalize(np.sqrt(counts.astype(np.float32)) * idf)


def _bands(n_letters: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(n_letters, 1))[1] - 1


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    ``languages`` labels each row of ``centroids``. ``floors`` holds the rejection thresholds, with
    shape (n_centroids, n_length_bands).
    """

    settings: LanguageSettings
    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: np.ndarray

    def judge(self, counts: np.ndarray, n_letters: np.ndarray) -> list:
        """Classify a batch and return the columns that ``identify_language`` adds."""
        # Double precision makes a text's score practically independent of its batch.
        similarities = _tf_idf(counts, self.idf).astype(np.float64) @ self.centroids.T
        nearest = similarities.round(9).argmax(axis=1)
        has_letters = n_letters > 0
        scores = np.clip(similarities.max(axis=1), 0, 1).round(9) * has_letters
        languages = np.where(
            has_letters, np.array(self.languages, object)[nearest], UNDETERMINED
        )
        below_threshold = scores < self.floors[nearest, _bands(n_letters)]
        return [
            pa.array(languages, pa.string()),
            scores,
            below_threshold | ~has_letters,
            n_letters,
        ]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity), ``rejected`` and ``n_letters``.

    Each row, including duplicates, is classified independently on its full text. ``lang_pred`` is
    the nearest language even if the text is rejected, with ties broken alphabetically. A null text
    or one without letters is labelled ``und`` and rejected, with score 0.
    """

    def init_task():
        count_ngrams = NgramCounter(model.settings)
        return lambda texts: model.judge(*count_ngrams(texts))

    return add_text_columns(docs, _COLUMNS, init_task, _SLICE_ROWS)


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows rejected by ``identify_language``, leaving other rows unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return identify_language(wrapped, model).filter("NOT rejected").select("row.*")


def _compute_idf(texts: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute smoothed IDF over all distinct ``texts``.

    Each task emits one row per bucket and one total. Each of n duplicates has weight 1/n, so a text
    counts once without its duplicates being shuffled to the same partition.
    """
    n_buckets = 1 << settings.hash_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_ngrams = NgramCounter(settings)
        totals = np.zeros(n_buckets + 1)
        for batch in batches:
            weights = 1 / batch["copies"].fill_null(1).to_numpy()
            for chunk in slices(batch["text"].cast(pa.string()), max_rows=_SLICE_ROWS):
                chunk_weights, weights = np.split(weights, [len(chunk)])
                totals += np.append(
                    np.einsum("i,ij->j", chunk_weights, count_ngrams(chunk)[0] > 0),
                    chunk_weights.sum(),
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    hashed = texts.select("text", F.xxhash64("text").alias("text_hash"))
    duplicates = (
        hashed.groupBy("text_hash")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    with_copies = hashed.join(
        write_and_reload(duplicates, "repeated-texts"), "text_hash", "left"
    )
    partial_counts = with_copies.select("text", "copies").mapInArrow(
        count_doc_freqs, "bucket bigint, texts double"
    )
    totals = np.zeros(n_buckets + 1)
    for bucket, n_texts in partial_counts.groupBy("bucket").sum("texts").collect():
        totals[bucket] = round(n_texts)
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def spherical_kmeans(
    vectors: np.ndarray, max_clusters: int, iterations: int
) -> np.ndarray:
    """Run spherical k-means, initialised from the first vectors. Empty clusters are dropped."""
    centroids = vectors[:max_clusters]
    for _ in range(iterations):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _l2_normalize(
            (np.unique(nearest)[:, None] == nearest).astype(vectors.dtype) @ vectors
        )
    return centroids


def _prune_centroids(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Keep the centroids that retain a member under leave-one-out assignment, or all if none does.

    The others represent outliers, which would score well only through self-similarity.
    """
    similarities = vectors @ centroids.T
    membership = similarities.argmax(axis=1)[:, None] == np.arange(len(centroids))
    loo_centroids = _l2_normalize(membership @ (membership.T @ vectors) - vectors)
    is_stable = np.einsum("ij,ij->i", vectors, loo_centroids) > np.where(
        membership, 0, similarities
    ).max(axis=1)
    return (
        centroids[membership[is_stable].any(axis=0)] if is_stable.any() else centroids
    )


def _fit_rejection_thresholds(training: DataFrame, model: LanguageModel) -> np.ndarray:
    """Fit the minimum cosine similarity per centroid and length band on all distinct training texts.

    An empty band falls back to the nearest shorter band. Failing that it uses the nearest longer
    one, divided by sqrt(2) per band because shorter texts score lower. No threshold is lower than
    the one derived by that rule from the language's most populated band, so an outlier that is
    alone in its band does not set its own threshold.
    """
    settings = model.settings
    # Rounding limits the percentile aggregation state to a histogram of at most 1,001 bins.
    distinct_scores = (
        identify_language(training.withColumn("text_hash", F.xxhash64("text")), model)
        .filter("lang = lang_pred AND n_letters > 0")
        .groupBy("lang", (F.length(F.bin("n_letters")) - 1).alias("band"), "text_hash")
        .agg(F.round(F.max("score"), 3).alias("score"))
    )
    band_stats = distinct_scores.groupBy("lang", "band").agg(
        F.count("*"), F.percentile("score", _QUANTILES)
    )
    language_stats: dict[str, dict[int, tuple[int, float]]] = {}
    for language, band, n_texts, (median, upper) in band_stats.collect():
        outlier_cutoff = median - settings.reject_deviations * (upper - median)
        threshold = round(min(settings.reject_share * median, outlier_cutoff), 6)
        language_stats.setdefault(language, {})[band] = n_texts, threshold

    def get_threshold(stats: dict[int, tuple[int, float]], band: int) -> float:
        nearest = max((b for b in stats if b <= band), default=min(stats))
        most_populated = max(sorted(stats), key=stats.get)
        return max(
            stats[b][1] / 2 ** (max(b - band, 0) / 2) for b in (nearest, most_populated)
        )

    centroid_stats = (
        language_stats.get(language, {0: (0, 0.0)}) for language in model.languages
    )
    return np.array(
        [
            [get_threshold(stats, band) for band in range(_NUM_LENGTH_BANDS)]
            for stats in centroid_stats
        ]
    )


def fit_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on the (doc_id, text, lang) rows that have both a text and a language.

    Duplicate texts count once. IDF and rejection thresholds are fitted on all distinct texts, and
    the centroids on a sample limited by ``settings.sample``. Without training data, the model
    rejects every text as ``und``.
    """
    training = labelled.select("doc_id", "text", "lang").filter(
        "text != '' AND lang IS NOT NULL"
    )
    idf = _compute_idf(training, settings)
    texts, labels = sample_texts(
        training, training.select("doc_id", "lang"), settings.sample
    )
    if not labels:
        reject_all_params = np.zeros((1, len(idf))), np.ones((1, _NUM_LENGTH_BANDS))
        return LanguageModel(settings, idf, (UNDETERMINED,), *reject_all_params)

    count_ngrams = NgramCounter(settings)
    languages = []
    centroids = []
    for language in sorted(set(labels)):
        chunks = slices(
            texts.filter([label == language for label in labels]), max_rows=_SLICE_ROWS
        )
        vectors = np.concatenate(
            [_tf_idf(count_ngrams(chunk)[0], idf) for chunk in chunks]
        )
        candidate_centroids = spherical_kmeans(
            vectors, settings.centroids, settings.iterations
        )
        centroids.append(_prune_centroids(candidate_centroids, vectors))
        languages += [language] * len(centroids[-1])
    all_centroids = np.concatenate(centroids, dtype="f8")
    zero_thresholds = np.zeros((len(languages), _NUM_LENGTH_BANDS))
    model = LanguageModel(
        settings, idf, tuple(languages), all_centroids, zero_thresholds
    )
    return replace(model, floors=_fit_rejection_thresholds(training, model))
