"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping heuristics vote on every text. Expectation-maximization estimates their reliability
from their agreement alone (Dawid and Skene, 1979), and the resulting posterior labels train a
hashed linear scorer (Ratner et al., "Data programming", 2016).
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.batches import (
    WordShapeEncoder,
    Words,
    add_text_columns,
    normalize_words,
    hash_strings,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    slices,
)
from demandcast.llm.learning import SampleLimits, optimize_adam, sample_texts, sigmoid

BAD, ABSTAIN, GOOD = range(3)


class TextSignals:
    """Word-level signals for a batch of texts, shared by the labelling functions and the scorer."""

    def __init__(self, texts: pa.StringArray, shape_encoder: WordShapeEncoder) -> None:
        self.words = Words.of(texts)
        self.shapes, vocab_shape_codes = shape_encoder(self.words.vocabulary)
        self.shape_codes = vocab_shape_codes[self.words.codes]
        codes = self.words.codes
        self.echoes = codes == self.words.neighbours(codes, -1, -1)
        ngram_hashes = mix64(
            (offsets_to_segment_ids(self.words.offsets) << 32 | codes).astype(np.uint64)
        )
        self.word_seen = _duplicate_mask(ngram_hashes)
        for offset in (-1, -2):
            ngram_hashes = mix64(
                ngram_hashes
                ^ self.words.neighbours(codes, offset, -1).astype(np.uint64)
            )
        self.phrase_seen = _duplicate_mask(ngram_hashes)

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of words in each text for which ``mask`` is true."""
        match_counts = reduce_segments(
            np.add, mask.astype(np.int32), self.words.offsets
        )
        return match_counts / np.maximum(self.words.counts, 1)

    def shaped(self, pattern: str) -> np.ndarray:
        """Return the fraction of words in each text whose shape matches ``pattern``."""
        search = re.compile(pattern).search
        return self.share(
            np.array([bool(search(s)) for s in self.shapes], bool)[self.shape_codes]
        )

    def variety(self) -> np.ndarray:
        """Return the log type-token ratio, which unlike the plain ratio barely falls with length."""
        counts = self.words.counts
        return np.log(2 + counts * (1 - self.share(self.word_seen))) / np.log(
            2 + counts
        )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    # Dictionary codes are assigned in order of first appearance.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


@dataclass(frozen=True)
class LabellingFunction:
    """Votes BAD or GOOD at or beyond the ``bad`` or ``good`` threshold, and abstains in between."""

    name: str
    measure: Callable[[TextSignals], np.ndarray]
    bad: float
    good: float

    def vote(self, signals: TextSignals) -> np.ndarray:
        scaled = (self.measure(signals) - self.bad) / (self.good - self.bad)
        return np.select([scaled <= 0, scaled >= 1], [BAD, GOOD], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", lambda s: s.shaped(r"[#*$%&|<>]|[!?]{2}"), bad=0.2, good=0.02
    ),
    LabellingFunction("capitals", lambda s: s.shaped(r"^AA[^a]*$"), bad=0.5, good=0.1),
    LabellingFunction(
        "plain_words", lambda s: s.shaped(r"^[Aa]a*[.,;:?!]?$"), bad=0.6, good=0.85
    ),
    LabellingFunction(
        "function_words", lambda s: s.shaped(r"^[Aa]a{0,2}[.,]?$"), bad=0.05, good=0.15
    ),
    LabellingFunction(
        "sentence_ends", lambda s: s.shaped(r"a[.?!]$"), bad=0.005, good=0.02
    ),
    LabellingFunction("echoes", lambda s: s.share(s.echoes), bad=0.3, good=0.05),
    LabellingFunction(
        "repeated_phrases", lambda s: s.share(s.phrase_seen), bad=0.4, good=0.1
    ),
    LabellingFunction("variety", TextSignals.variety, bad=0.7, good=0.8),
    LabellingFunction("length", lambda s: s.words.counts, bad=9, good=50),
)


def _build_vote_matrix(signals: TextSignals) -> np.ndarray:
    return np.stack([lf.vote(signals) for lf in LABELLING_FUNCTIONS], axis=1)


@dataclass(frozen=True)
class LabelModel:
    """Class ``prior`` over (bad, good) and ``confusion`` shaped (labelling function, true class, vote)."""

    prior: np.ndarray
    confusion: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each text, given ``votes`` shaped (text, labelling function)."""
        log_likelihoods = np.log(self.confusion)[np.arange(votes.shape[1]), :, votes]
        log_joint = np.log(self.prior) + log_likelihoods.sum(axis=1)
        return sigmoid(log_joint[:, 1] - log_joint[:, 0])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.confusion * self.prior[:, None]
        return (joint[:, 0, BAD] + joint[:, 1, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(1, 2)
        )


def estimate_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    iterations: int = 100,
    smoothing: float = 0.002,
) -> LabelModel:
    """Run EM on the distinct patterns in ``votes``, weighted by their ``counts``.

    Texts with at least two bad votes are initialized as bad. ``smoothing`` is added to every
    probability to keep it above 0, so that no single labelling function can override all others.
    """
    p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
    one_hot_votes = np.eye(3)[votes]

    def normalize(mass: np.ndarray) -> np.ndarray:
        smoothed = (
            mass / np.maximum(mass.sum(axis=-1, keepdims=True), 1e-12) + smoothing
        )
        return smoothed / smoothed.sum(axis=-1, keepdims=True)

    for _ in range(iterations):
        mass = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
        model = LabelModel(
            normalize(mass.sum(axis=0)),
            normalize(np.einsum("pc,plv->lcv", mass, one_hot_votes)),
        )
        p_good = model.posterior(votes)
    return model


def fit_label_model(docs: DataFrame) -> LabelModel:
    """Fit the label model on all texts with words, collecting only a count per vote pattern."""
    powers_of_three = 3 ** np.arange(len(LABELLING_FUNCTIONS))

    def init_task():
        shape_encoder = WordShapeEncoder()

        def encode_vote_patterns(texts: pa.StringArray) -> list[pa.Array]:
            signals = TextSignals(texts, shape_encoder)
            return [
                pa.array(
                    _build_vote_matrix(signals) @ powers_of_three,
                    mask=signals.words.counts == 0,
                )
            ]

        return encode_vote_patterns

    doc_votes = add_text_columns(docs.select("text"), {"pattern": "bigint"}, init_task)
    pattern_counts = sorted(
        doc_votes.filter("pattern IS NOT NULL").groupBy("pattern").count().collect()
    )
    patterns, counts = np.array(pattern_counts, np.int64).reshape(-1, 2).T
    return estimate_label_model(patterns[:, None] // powers_of_three % 3, counts)


@dataclass(frozen=True)
class ScorerSettings:
    """Hyperparameters for a scorer with ``2 ** hash_bits`` weights, trained on a corpus ``sample``."""

    hash_bits: int = 16
    steps: int = 400
    batch_size: int = 64
    rate: float = 0.2
    decay: float = 1e-4
    seed: int = 42
    sample: SampleLimits = SampleLimits()


def _features(signals: TextSignals, hash_bits: int) -> np.ndarray:
    """Return four hashed features per word: the word, its shape, shape bigram and repetition flags."""
    words = signals.words
    short_shapes = [re.sub(r"(.)\1{2,}", r"\1\1", shape) for shape in signals.shapes]
    shape_hashes = hash_strings(pa.array(short_shapes, pa.string()))[
        signals.shape_codes, 0
    ]
    repetition_codes = (
        1 + signals.echoes + 2 * signals.word_seen + 4 * signals.phrase_seen
    )
    hashes = (
        hash_strings(normalize_words(words.vocabulary))[words.codes, 0],
        mix64(shape_hashes),
        mix64(shape_hashes + 3 * words.neighbours(shape_hashes, -1, 1)),
        mix64(np.arange(9, dtype=np.uint64))[repetition_codes],
    )
    return np.stack([column >> (64 - hash_bits) for column in hashes], axis=1).astype(
        np.int32
    )


@dataclass(frozen=True)
class QualityScorer:
    """Linear scorer whose logit is ``bias`` plus the text's mean feature weight per word."""

    weights: np.ndarray
    bias: np.ndarray

    def predict(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        word_weights = sum(self.weights.take(column) for column in features.T).astype(
            np.float64
        )
        totals = reduce_segments(np.add, word_weights, lengths_to_offsets(counts))
        return sigmoid(totals / np.maximum(counts, 1) + self.bias) * (counts > 0)

    def score(self, signals: TextSignals) -> np.ndarray:
        hash_bits = len(self.weights).bit_length() - 1
        return self.predict(_features(signals, hash_bits), signals.words.counts)


def train_scorer(
    texts: pa.StringArray,
    label_model: LabelModel,
    settings: ScorerSettings = ScorerSettings(),
) -> QualityScorer:
    """Train the scorer on in-memory texts by minimizing log loss against the posterior labels."""
    initial_params = np.zeros(1 << settings.hash_bits), np.zeros(1)
    shape_encoder = WordShapeEncoder()
    training_chunks = []
    for chunk in slices(texts):
        signals = TextSignals(chunk, shape_encoder)
        posterior = label_model.posterior(_build_vote_matrix(signals))
        training_chunks.append(
            (_features(signals, settings.hash_bits), signals.words.counts, posterior)
        )
    if not any(counts.any() for _, counts, _ in training_chunks):
        return QualityScorer(*initial_params)
    features, counts, targets = map(np.concatenate, zip(*training_chunks))
    offsets = lengths_to_offsets(counts)
    nonempty_indices = np.flatnonzero(counts)

    def compute_gradients(
        params: list[np.ndarray], rng: np.random.Generator
    ) -> list[np.ndarray]:
        batch = rng.choice(nonempty_indices, settings.batch_size)
        scorer = QualityScorer(*params)
        batch_features = features[concat_ranges(offsets[batch], counts[batch])]
        batch_counts = counts[batch]
        error = (scorer.predict(batch_features, batch_counts) - targets[batch]) / len(
            batch
        )
        feature_grads = np.repeat(
            error / batch_counts, batch_counts * batch_features.shape[1]
        )
        weight_grads = np.bincount(
            batch_features.ravel(), feature_grads, len(scorer.weights)
        )
        return [
            weight_grads + settings.decay * scorer.weights,
            error.sum(keepdims=True),
        ]

    return QualityScorer(
        *optimize_adam(
            initial_params,
            compute_gradients,
            settings.steps,
            settings.rate,
            settings.seed,
        )
    )


def classify_quality(
    docs: DataFrame, settings: ScorerSettings = ScorerSettings()
) -> DataFrame:
    """Add the scorer's ``score``, the label model's ``posterior``, and ``kept`` (score >= 0.5).

    The label model is fitted on all rows and the scorer on a sample bounded by ``settings.sample``.
    Every row, including duplicates, is scored on its full text. Null texts and texts without words
    get a score and posterior of 0. Empty input returns no rows.
    """
    label_model = fit_label_model(docs)
    texts, _ = sample_texts(docs, docs.select("doc_id", F.lit(0)), settings.sample)
    scorer = train_scorer(texts, label_model, settings)

    def init_task():
        shape_encoder = WordShapeEncoder()

        def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
            signals = TextSignals(texts, shape_encoder)
            scores = scorer.score(signals)
            posterior = label_model.posterior(_build_vote_matrix(signals))
            return [scores, posterior * (signals.words.counts > 0), scores >= 0.5]

        return score_batch

    return add_text_columns(
        docs, {"score": "double", "posterior": "double", "kept": "boolean"}, init_task
    )
