"""Toxicity scoring with a small convolutional network over hashed word embeddings.

Based on Kim, "Convolutional neural networks for sentence classification" (2014). Max pooling lets
a single insult determine the score of a text of any length. As in that paper's two-channel model,
each embedding has a static part and a learned part. The static part is the feature's log-count
ratio (Wang and Manning, 2012), which allows training on just a few dozen toxic examples.

Max pooling cannot distinguish one suspicious word from several, so each word's ratio is hashed into
one of several static dimensions (*lanes*), and each filter is initialized to read one lane.
Different insults then activate different filters and add up, while a repeated word counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import (
    Words,
    add_text_columns,
    normalize_words,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    slices,
)
from demandcast.llm.learning import SampleLimits, optimize_adam, sample_texts, sigmoid
from demandcast.llm.tables import salted_left_join, write_and_reload

DEFAULT_THRESHOLD = 0.3

# Prefix lengths hashed alongside the full word, so that words with the same stem share features.
_STEM_BYTES = (3, 4, 5, 6, 7, 8, 9, 10)

# Chunk sizes in words and text bytes. Hashing uses many times the memory of its input.
_HASH_WORDS, _HASH_BYTES = 16_384, 512 << 10

# Longer texts contain more suspicious words by chance, so length is a feature. It saturates near
# these word counts so that brevity alone is not evidence and padding cannot hide an insult.
_SHORT_TEXT, _LONG_TEXT = 64, 2000

# Candidate thresholds are multiples of 1 / _SCORE_STEPS.
_SCORE_STEPS = 100


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters. Only the top ``features`` hashes get embeddings.

    A word vector has ``dimensions`` learned values followed by ``lanes`` static ones. ``decay``
    regularizes embeddings and filters towards their initial values. Training runs for ``steps``,
    then fine-tunes for ``settling_steps`` at one fifth of the learning rate.
    """

    features: int = 8192
    dimensions: int = 8
    lanes: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    steps: int = 150
    settling_steps: int = 100
    batch_size: int = 32
    rate: float = 0.05
    decay: float = 0.3
    seed: int = 42
    sample: SampleLimits = SampleLimits()

    def __post_init__(self) -> None:
        if not 0 < self.lanes <= len(self.widths) * self.filters_per_width:
            raise ValueError(
                "lanes must be above 0, and each needs a filter to watch it"
            )


def _word_hashes(vocabulary: pa.StringArray) -> np.ndarray:
    """Hash each word and its prefixes, using 0 where the word is no longer than the prefix."""
    normalized = normalize_words(vocabulary)
    hashes = hash_strings(normalized, _STEM_BYTES)
    hashes[:, 0] = mix64(hashes[:, 0])
    hashes[
        pc.binary_length(normalized).to_numpy()[:, None] <= np.array([0, *_STEM_BYTES])
    ] = 0
    return hashes


@dataclass(frozen=True)
class WordFeatures:
    """Embedding ``rows`` and their ``ratios``, both shaped (stem, word), and each word's lane index."""

    rows: np.ndarray
    ratios: np.ndarray
    lanes: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Convolutional toxicity classifier.

    ``ratios`` and ``embeddings`` are aligned with the sorted ``hashes``; row 0 is all zeros and
    represents unknown features. ``filters`` has shape (offset, dimension, filter) and is zero-padded
    beyond each filter's width. Lanes are assigned at random, so all filters share one bias and one
    weight in ``output``.
    """

    hashes: np.ndarray
    ratios: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray

    def features_of(self, vocabulary: pa.StringArray) -> WordFeatures:
        rows = np.zeros((1 + len(_STEM_BYTES), len(vocabulary)), np.int32)
        lanes = np.zeros(len(vocabulary), np.intp)
        embedding_dim = self.embeddings.shape[1]
        for start in range(0, len(vocabulary), _HASH_WORDS):
            chunk = slice(start, start + _HASH_WORDS)
            hashes = _word_hashes(vocabulary[chunk])
            indices = pc.index_in(hashes.ravel(), pa.array(self.hashes)).fill_null(0)
            rows[:, chunk] = indices.to_numpy().reshape(hashes.shape).T
            lanes[chunk] = embedding_dim + hashes[:, 0] % (
                self.filters.shape[1] - embedding_dim
            )
        return WordFeatures(rows, self.ratios[rows], lanes)

    def embed(self, features: WordFeatures) -> np.ndarray:
        """Return one vector per word, plus a trailing zero vector for end-of-text padding.

        The learned part weights each stem by its ratio. The lane uses only the maximum ratio,
        since a word's stems overlap.
        """
        stem_embeddings = self.embeddings.take(features.rows, axis=0)
        n_words = len(features.lanes)
        vectors = np.zeros((n_words + 1, self.filters.shape[1]), self.filters.dtype)
        vectors[:-1, : stem_embeddings.shape[2]] = np.einsum(
            "sw,swd->wd", features.ratios, stem_embeddings
        )
        vectors[np.arange(n_words), features.lanes] = features.ratios.max(axis=0)
        return vectors

    def convolve(
        self, words: Words, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window of word codes and the filter responses at each position."""
        windows = np.stack(
            [
                words.neighbours(words.codes, offset, -1)
                for offset in range(len(self.filters))
            ]
        )
        terms = (
            (vectors @ weights).take(codes, axis=0)
            for weights, codes in zip(self.filters, windows)
        )
        return windows.T, sum(terms)

    def pool(self, words: Words, responses: np.ndarray) -> np.ndarray:
        """Max-pool each filter's responses per text, then apply the bias and softplus."""
        return np.logaddexp(
            reduce_segments(np.maximum, responses, words.offsets) + self.filter_bias, 0
        )

    def judge(self, words: Words, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output layer's inputs (pooled sum, log length, 1) and the score per text."""
        log_length = np.log(
            (np.minimum(words.counts, _LONG_TEXT) / _SHORT_TEXT + 1) / 4
        )
        inputs = np.stack(
            [pooled.sum(axis=1), log_length, np.ones_like(log_length)], axis=1
        )
        return inputs, sigmoid(inputs @ self.output)

    def score(self, texts: pa.StringArray) -> np.ndarray:
        words = Words.of(texts)
        _, responses = self.convolve(
            words, self.embed(self.features_of(words.vocabulary))
        )
        return self.judge(words, self.pool(words, responses))[1]

    def gradients(
        self, words: Words, features: WordFeatures, is_toxic: np.ndarray
    ) -> list:
        """Return mean log loss gradients in trainable field order. Texts must be non-empty."""
        vectors = self.embed(features)
        windows, responses = self.convolve(words, vectors)
        pooled = self.pool(words, responses)
        inputs, scores = self.judge(words, pooled)
        error = (scores - is_toxic) / len(is_toxic)
        response_grads = error[:, None] * self.output[0] * -np.expm1(-pooled)
        max_windows = windows[
            [a + responses[a:b].argmax(axis=0) for a, b in pairwise(words.offsets)]
        ]
        word_grads = np.einsum(
            "tf,kdf->tfkd", response_grads, self.filters[:, : self.embeddings.shape[1]]
        )
        embedding_grads = np.zeros_like(self.embeddings)
        is_word = max_windows >= 0
        stem_grads = (
            features.ratios[:, max_windows[is_word], None] * word_grads[is_word]
        )
        np.add.at(
            embedding_grads,
            features.rows[:, max_windows[is_word]],
            stem_grads.astype(embedding_grads.dtype),
        )
        filter_grads = np.einsum("tf,tfkd->kdf", response_grads, vectors[max_windows])
        return [
            embedding_grads,
            filter_grads,
            response_grads.sum().reshape(1),
            error @ inputs,
        ]


def _hashes_by_text(texts: pa.StringArray) -> Iterator[pa.Array]:
    """Yield word and stem hashes in chunks, deduplicated within each text."""
    for chunk in slices(texts, _HASH_BYTES):
        words = Words.of(chunk)
        hashes = _word_hashes(words.vocabulary)
        codes_by_text = np.split(words.codes, words.offsets[1:-1])
        yield pa.concat_arrays(
            [pc.unique(hashes[codes].ravel()) for codes in codes_by_text]
        )


def _select_feature_hashes(
    texts: pa.StringArray, is_toxic: np.ndarray, max_features: int
) -> tuple[np.ndarray, ...]:
    """Return the hashes most indicative of toxicity (sorted, with a leading 0) and their log ratios.

    The ratios have three rows: one clean occurrence left out, one toxic occurrence left out, and
    full counts. Training uses the leave-one-out ratios so that rare words do not leak the label.
    """
    toxic_hashes = np.concatenate([*_hashes_by_text(texts.filter(is_toxic))])
    hashes, toxic_counts = np.unique(toxic_hashes, return_counts=True)
    clean_counts = np.zeros_like(toxic_counts)
    toxic_rate = is_toxic.mean()
    for chunk in _hashes_by_text(texts.filter(~is_toxic)):
        chunk_hashes, chunk_counts = np.unique(chunk, return_counts=True)
        indices = np.searchsorted(hashes, chunk_hashes).clip(max=len(hashes) - 1)
        is_match = hashes[indices] == chunk_hashes
        clean_counts[indices[is_match]] += chunk_counts[is_match]
    is_recurring = toxic_counts > 1
    hashes = hashes[is_recurring]
    toxic_counts = toxic_counts[is_recurring]
    clean_counts = clean_counts[is_recurring]

    def log_ratio(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        # Discount one occurrence and smooth with two average texts, so chance counts score near 0.
        odds = ((n_toxic - 1).clip(0) / toxic_rate + 2) / (
            n_clean.clip(0) / (1 - toxic_rate) + 2
        )
        return np.log(odds.clip(1), dtype=np.float32)

    count_pairs = (
        (toxic_counts, clean_counts - 1),
        (toxic_counts - 1, clean_counts),
        (toxic_counts, clean_counts),
    )
    ratios = np.stack([log_ratio(*pair) for pair in count_pairs])
    selected = np.lexsort((hashes, -ratios[0]))[:max_features]
    selected = selected[(ratios[0, selected] > 0) & (hashes[selected] != 0)]
    selected = selected[np.argsort(hashes[selected])]
    return np.pad(hashes[selected], (1, 0)), np.pad(
        ratios[:, selected], ((0, 0), (1, 0))
    )


def _init_filters(settings: NetworkSettings) -> tuple[np.ndarray, np.ndarray]:
    """Return filters initialized to read one lane each, and a mask of each filter's valid offsets."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    width_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]
    shape = (widths.max(), settings.dimensions, len(widths))
    filter_indices = np.arange(len(widths))
    weights = np.random.default_rng(settings.seed).normal(0, 0.02, shape) * width_mask
    filters = np.pad(weights, ((0, 0), (0, settings.lanes), (0, 0)))
    filters[
        0, settings.dimensions + filter_indices % settings.lanes, filter_indices
    ] = 1
    return filters, width_mask


def train_network(
    texts: pa.StringArray,
    is_toxic: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train on in-memory texts. If only one class has any words, the model always predicts it."""
    words = Words.of(texts)
    class_indices = [
        np.flatnonzero((is_toxic == label) & (words.counts > 0))
        for label in (False, True)
    ]
    filters, width_mask = _init_filters(settings)
    if not all(map(len, class_indices)):
        empty_features = (
            np.zeros(1, np.uint64),
            np.zeros(1),
            np.zeros((1, settings.dimensions)),
        )
        output = np.array([0, 0, 10.0 if len(class_indices[1]) else -10.0])
        return ToxicityModel(*empty_features, filters, np.zeros(1), output)

    hashes, ratios = _select_feature_hashes(texts, is_toxic, settings.features)
    build_model = partial(ToxicityModel, hashes, ratios[-1])
    embeddings = np.zeros((len(hashes), settings.dimensions))
    initial_params = (
        embeddings,
        filters,
        np.array([-ratios.max() / 2]),
        np.array([0.5, 0, -3]),
    )
    vocab_features = build_model(*initial_params).features_of(words.vocabulary)
    n_toxic = max(1, settings.batch_size // 4)

    def compute_gradients(
        params: list[np.ndarray], rng: np.random.Generator
    ) -> list[np.ndarray]:
        sample_sizes = settings.batch_size - n_toxic, n_toxic
        batch = np.concatenate(
            [rng.choice(*args) for args in zip(class_indices, sample_sizes)]
        )
        counts = words.counts[batch]
        model = build_model(*params)
        codes = words.codes[concat_ranges(words.offsets[batch], counts)]
        pairs = pa.array(
            2 * codes + np.repeat(is_toxic[batch], counts)
        ).dictionary_encode()
        word_codes, labels = np.divmod(pairs.dictionary.to_numpy(), 2)
        rows = vocab_features.rows.take(word_codes, axis=1)
        features = WordFeatures(
            rows, ratios[labels, rows], vocab_features.lanes[word_codes]
        )
        batch_words = Words(
            None, pairs.indices.to_numpy().astype(np.intp), lengths_to_offsets(counts)
        )
        grads = model.gradients(batch_words, features, is_toxic[batch])
        grads[0] += settings.decay * model.embeddings
        grads[1] = grads[1] * width_mask + settings.decay * (model.filters - filters)
        return grads

    coarse_params = optimize_adam(
        initial_params, compute_gradients, settings.steps, settings.rate, settings.seed
    )
    final_params = optimize_adam(
        coarse_params,
        compute_gradients,
        settings.settling_steps,
        settings.rate / 5,
        settings.seed + 1,
    )
    return build_model(*final_params)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> ToxicityModel:
    """Fit the model on a sample of the labelled texts, bounded by ``settings.sample``.

    ``labels`` has columns (doc_id, toxic), where ``toxic`` is 0 or 1. Null labels and texts are
    ignored.
    """
    texts, is_toxic = sample_texts(
        docs, labels.select("doc_id", "toxic"), settings.sample
    )
    return train_network(texts, np.array(is_toxic, bool), settings)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed solely from the row's full text.

    Every row is scored, including duplicates. Null or empty text is scored like non-toxic words.
    """
    return add_text_columns(
        docs, {"score": "double"}, lambda: lambda texts: [model.score(texts)]
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 5
) -> DataFrame:
    """Return (lang, threshold), maximizing F1 over all labelled rows of each language.

    Ties go to the threshold closest to the default. Languages with fewer than ``min_toxic`` toxic
    rows are omitted. Scores are binned first, so search cost does not grow with a language's size.
    """
    n_bins = _SCORE_STEPS
    default_bin = round(DEFAULT_THRESHOLD * _SCORE_STEPS)
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    bins = scored.join(doc_labels, "doc_id").groupBy(
        "lang", "toxic", F.floor(F.col("score") * n_bins).alias("bin")
    )
    threshold_stats = (
        bins.count()
        .selectExpr("*", f"explode(sequence(1, {n_bins - 1})) AS cut")
        .groupBy("lang", "cut")
        .agg(
            F.expr("sum(count * toxic) AS toxic"),
            F.expr("sum(if(bin >= cut, count, 0)) AS flagged"),
            F.expr("sum(if(bin >= cut, count * toxic, 0)) AS caught"),
        )
        .filter(F.col("toxic") >= max(min_toxic, 1))
    )
    rank_key = f"struct(caught / (toxic + flagged), -abs(cut - {default_bin}), cut)"
    return threshold_stats.groupBy("lang").agg(
        F.expr(f"max_by(cut, {rank_key}) / {n_bins} AS threshold")
    )


def flag_toxic(
    docs: DataFrame, labels: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Train on ``labels`` and return (doc_id, lang, score, threshold, flagged) for every row.

    ``flagged`` is true when the score is at or above the threshold for the row's ``lang``. Null and
    rare languages use the default threshold. Empty input returns no rows.
    """
    model = fit_toxicity(docs, labels, settings)
    scored = write_and_reload(
        with_toxicity(docs, model).select("doc_id", "lang", "score"), "toxicity"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    joined = salted_left_join(
        scored, calibrate_thresholds(scored, labels), "lang", "doc_id"
    )
    is_flagged = F.col("score") >= threshold
    return joined.select(
        *scored.columns, threshold.alias("threshold"), is_flagged.alias("flagged")
    )
