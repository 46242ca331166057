"""Conditional random field (CRF) PII tagger based on word shapes and neighbouring tokens.

Detects PII that fixed patterns miss: national phone numbers, mistyped card numbers, spelled-out
addresses, access keys, identity numbers, and names that follow a title or greeting.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcast.llm import crf
from demandcast.llm.batches import (
    WordShapeEncoder,
    Words,
    normalize_words,
    from_utf8_bytes,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from demandcast.llm.learning import optimize_adam
from demandcast.llm.pii_rules import Span

# Token delimiters, in addition to whitespace.
_SEPARATORS = '="<>|;'
_TOKEN_PATTERN = re.compile(rf"[^\x20\x09-\x0D{_SEPARATORS}]+")

# Leading and trailing punctuation to strip from a token's value.
_OPENING, _CLOSING = "'*[{`", ".,:!?'*#$%&]}`"

# Cue words that signal a nearby value, by category. Other words are represented only by shape.
CUES = {
    "title": "mr mrs ms dr prof herr frau monsieur madame mme señor señora sra",
    "greeting": "dear named signed",
    "name": "name",
    "copula": "is",
    "phone": "phone tel telefon téléphone teléfono mobile call fax",
    "card": "card visa mastercard karte carte tarjeta",
    "id": "ssn iban passport",
    "secret": "token key secret password api_key bearer",
    "order": "order invoice isbn version commit sha checksum",
    "at": "at",
    "dot": "dot",
}
_CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}

# Context window: relative positions of the tokens used to predict a token's label.
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_OUTSIDE_LABEL = "O"


def _shape_features(shape: str, cue: str) -> tuple[str, ...]:
    """Return the features of a (shape, cue) pair, from the exact shape to coarse traits."""
    stripped = shape.lstrip(_OPENING).rstrip(_CLOSING)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    charset = "".join(sorted(set(stripped)))
    length_bucket = min(len(stripped) // 4, 5)
    end_punct = shape[-1:] if shape[-1:] in ".,:" else ""
    return (
        "bias",
        f"shape {stripped if len(stripped) <= 20 else ''}",
        f"outline {short_shape if len(short_shape) <= 10 else ''}",
        f"marks {charset} {length_bucket}",
        f"digits {min(stripped.count('9'), 20)} {stripped.isalnum()}",
        f"traits {'@' in stripped} {'9' in stripped} {'/' in stripped} {min(len(short_shape) // 3, 3)}",
        f"cue {cue}",
        f"cue in shape {cue} {shape[:1]} {end_punct}",
    )


@dataclass(frozen=True)
class TokenBatch:
    """A tokenized batch. Tokens with the same shape and cue share a row of ``features``.

    For each offset in ``_CONTEXT_OFFSETS``, ``context`` holds the feature row index of each token's
    neighbour at that offset. The last feature row is padding for text boundaries.
    """

    features: list[tuple[str, ...]]
    context: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, shape_encoder: WordShapeEncoder) -> TokenBatch:
        content, offsets = utf8_bytes(texts)
        separator_table = bytes.maketrans(_SEPARATORS.encode(), b" " * len(_SEPARATORS))
        words = Words.of(
            from_utf8_bytes(content.tobytes().translate(separator_table), offsets)
        )
        shapes, shape_codes = shape_encoder(words.vocabulary)
        cues = [*_CUE_BY_WORD.values(), ""]
        cue_codes = pc.index_in(
            normalize_words(words.vocabulary), pa.array(_CUE_BY_WORD, pa.string())
        )
        pair_codes = (
            shape_codes * len(cues) + cue_codes.fill_null(len(cues) - 1).to_numpy()
        )
        encoded_pairs = pa.array(pair_codes).dictionary_encode()
        unique_pairs = [
            divmod(code, len(cues)) for code in encoded_pairs.dictionary.to_pylist()
        ]
        features = [
            _shape_features(shapes[shape], cues[cue]) for shape, cue in unique_pairs
        ]
        rows = encoded_pairs.indices.to_numpy().astype(np.intp)[words.codes]
        context = np.stack(
            [
                words.neighbours(rows, offset, len(features))
                for offset in _CONTEXT_OFFSETS
            ]
        )
        return cls([*features, _shape_features(".", "edge")], context, words.offsets)

    def numbered(self, feature_index: Mapping[str, int]) -> np.ndarray:
        """Map ``features`` to their ids in ``feature_index``, using 0 for unknown features."""
        return np.array(
            [
                [feature_index.get(feature, 0) for feature in row]
                for row in self.features
            ]
        )


def _emissions(
    weights: np.ndarray, feature_ids: np.ndarray, context: np.ndarray
) -> np.ndarray:
    """Compute emission scores of shape (tokens, labels), excluding transition scores."""
    row_scores = weights[:, feature_ids].sum(axis=2)
    total = row_scores[0].take(context[0], axis=0)
    for scores, rows in zip(row_scores[1:], context[1:]):
        total += scores.take(rows, axis=0)
    return total


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels (``O``, ``B-kind`` and ``I-kind``).

    ``weights`` has shape (context offsets, features, labels).
    """

    labels: tuple[str, ...]
    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(
        self, texts: pa.StringArray, shape_encoder: WordShapeEncoder
    ) -> dict[int, list[Span]]:
        """Return spans keyed by batch index, for texts with at least one tagged token."""
        tokens = TokenBatch.of(texts, shape_encoder)
        emissions = _emissions(
            self.weights, tokens.numbered(self.features), tokens.context
        )
        label_ids = crf.decode(emissions, self.transitions, tokens.offsets)
        tagged_rows = np.unique(
            np.searchsorted(tokens.offsets, np.flatnonzero(label_ids), "right") - 1
        )
        return {
            row: self._spans(
                texts[row].as_py(), label_ids[slice(*tokens.offsets[row : row + 2])]
            )
            for row in tagged_rows.tolist()
        }

    def _spans(self, text: str, label_ids: np.ndarray) -> list[Span]:
        """Convert BIO labels to character spans, stripping surrounding punctuation."""
        token_bounds = [match.span() for match in _TOKEN_PATTERN.finditer(text)]
        spans = []
        for first in np.flatnonzero(label_ids):
            prefix, kind = self.labels[label_ids[first]].split("-", 1)
            if prefix != "B":
                continue
            last = first
            while (
                last + 1 < len(label_ids)
                and self.labels[label_ids[last + 1]] == f"I-{kind}"
            ):
                last += 1
            left_stripped = text[token_bounds[first][0] : token_bounds[last][1]].lstrip(
                _OPENING
            )
            if value := left_stripped.rstrip(_CLOSING):
                start = token_bounds[last][1] - len(left_stripped)
                spans.append(Span(kind, start, start + len(value)))
        return spans


def _token_labels(text: str, spans: Sequence[Span]) -> list[str]:
    labels, previous = [], None
    for token in _TOKEN_PATTERN.finditer(text):
        span = next(
            (s for s in spans if s.start < token.end() and token.start() < s.end), None
        )
        labels.append(
            f"{'I' if span == previous else 'B'}-{span.kind}"
            if span
            else _OUTSIDE_LABEL
        )
        previous = span
    return labels


@dataclass(frozen=True)
class TaggerSettings:
    """Training settings. Uses at most ``max_examples`` texts of up to ``max_chars`` characters."""

    max_examples: int = 5000
    max_chars: int = 2000
    steps: int = 300
    batch_size: int = 64
    rate: float = 0.2
    decay: float = 1e-4
    transition_decay: float = 2e-3
    seed: int = 42


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    settings: TaggerSettings = TaggerSettings(),
) -> Tagger:
    """Train a tagger by maximum likelihood. Without labelled spans, the tagger detects nothing."""
    token_labels = [
        label for text, spans in examples for label in _token_labels(text, spans)
    ]
    labels = (_OUTSIDE_LABEL, *sorted(set(token_labels) - {_OUTSIDE_LABEL}))
    tokens = TokenBatch.of(
        pa.array([text for text, _ in examples], pa.string()), WordShapeEncoder()
    )
    feature_index = {
        feature: i for i, feature in enumerate(sorted(set(chain(*tokens.features))), 1)
    }
    feature_ids = tokens.numbered(feature_index)
    lengths = np.diff(tokens.offsets)
    targets = np.array([labels.index(label) for label in token_labels])
    initial_params = np.zeros(
        (len(_CONTEXT_OFFSETS), len(feature_index) + 1, len(labels))
    ), np.zeros((len(labels),) * 2)
    if len(labels) == 1:
        return Tagger(labels, feature_index, *initial_params)

    def compute_gradients(
        params: list[np.ndarray], rng: np.random.Generator
    ) -> list[np.ndarray]:
        weights, transitions = params
        batch = rng.choice(np.flatnonzero(lengths), settings.batch_size)
        token_indices = concat_ranges(tokens.offsets[batch], lengths[batch])
        rows, context = np.unique(tokens.context[:, token_indices], return_inverse=True)
        emissions = _emissions(weights, feature_ids[rows], context)
        offsets = lengths_to_offsets(lengths[batch])
        emission_grad, transition_grad = crf.loss_gradients(
            emissions, transitions, targets[token_indices], offsets
        )
        feature_mask = np.zeros((len(feature_index) + 1, len(rows)), np.float32)
        feature_mask[feature_ids[rows].T, np.arange(len(rows))] = 1
        context_one_hot = (np.arange(len(rows))[:, None] == context[:, None, :]).astype(
            np.float32
        )
        return [
            feature_mask
            @ (context_one_hot @ emission_grad.astype(np.float32))
            / len(batch)
            + settings.decay * weights,
            transition_grad / len(batch) + settings.transition_decay * transitions,
        ]

    fitted_params = optimize_adam(
        initial_params, compute_gradients, settings.steps, settings.rate, settings.seed
    )
    return Tagger(labels, feature_index, *fitted_params)
