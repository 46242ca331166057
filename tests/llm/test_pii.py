"""Tests for PII rules, tagging and redaction. All addresses, numbers, keys and names are fake."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm import crf, queries
from demandcast.llm.batches import WordShapeEncoder
from demandcast.llm.pii import fit_tagger, redact, with_pii_spans
from demandcast.llm.pii_examples import generate_labelled_sentences
from demandcast.llm.pii_rules import find_rule_spans
from tests.llm.corpus import PRIVATE, TEXTS, by_id, documents, make_prose, write_tables

CARD_NUMBER = "4111 1111 1111 1111"


def find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (match.start(), priority, (kind, *match.span()))
        for priority, (kind, (pattern, is_valid)) in enumerate(rules.items())
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


TEXT_FRAGMENTS = [
    *"@.+- (a0٣é",
    "1.",
    "255.",
    "256",
    "0001",
    "b.c",
    "a@b.c",
    "1.2.3.4",
    "+1 234 567",
    CARD_NUMBER,
]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_regexes(text):
    assert find_rule_spans(text) == find_reference_spans(text)


def test_rules_take_linear_time_on_repeated_characters():
    assert find_rule_spans(f"{'a' * 500_000} @ {'7' * 500_000}.1.1.1") == []


def path_score(emissions, transitions, path):
    transition_score = sum(
        transitions[label_pair] for label_pair in pairwise([0, *path, 0])
    )
    return transition_score + emissions[np.arange(len(path)), path].sum()


@pytest.mark.parametrize("lead", [0, 3])
def test_decoding_finds_highest_scoring_path(lead):
    rng = np.random.default_rng(lead)
    offsets = np.cumsum([0, *[0, 1, 6, 2, 0, 5] * 6])
    emissions = rng.normal(0, 2, (offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += lead
    expected = []
    for seq_emissions in np.split(emissions, offsets[1:-1]):
        paths = map(list, product(range(3), repeat=len(seq_emissions)))
        expected += max(
            paths,
            key=lambda path, seq_emissions=seq_emissions: path_score(
                seq_emissions, transitions, path
            ),
        )
    assert crf.viterbi(emissions, transitions, offsets).tolist() == expected
    assert crf.decode(emissions, transitions, offsets).tolist() == expected


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 1, 1, 5])
    parameters = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    labels = np.array([2, 0, 1, 1, 2])

    def compute_loss():
        total = 0
        for seq_slice in (slice(0, 1), slice(1, 5)):
            seq_params = parameters[0][seq_slice], parameters[1]
            paths = product(range(3), repeat=len(seq_params[0]))
            scores = [path_score(*seq_params, list(path)) for path in paths]
            total += np.logaddexp.reduce(scores) - path_score(
                *seq_params, labels[seq_slice]
            )
        return total

    for values, gradients in zip(
        parameters, crf.loss_gradients(*parameters, labels, offsets)
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert gradients[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-4
            )


def test_tagger_has_high_exact_match_accuracy_on_unseen_sentences(tagger):
    examples = generate_labelled_sentences(800, seed=1)
    predictions = tagger.tag(
        pa.array([text for text, _ in examples]), WordShapeEncoder()
    )
    assert (
        np.mean(
            [predictions.get(i, []) == spans for i, (_, spans) in enumerate(examples)]
        )
        > 0.97
    )


def test_redacts_pii_missed_by_rules_and_preserves_other_text(spark, tagger):
    redactions = {
        f"\N{HOT PEPPER} a@b.example, {CARD_NUMBER}.": "\N{HOT PEPPER} [EMAIL], [CARD].",
        "please call (555) 010-4477 today": "please call [PHONE] today",
        "it was Dr. Élise Vantongeren who came": "it was Dr. [NAME] who came",
        "ask jane [at] example [dot] org now": "ask [EMAIL] now",
        'token="0123456789abcdef0a1b2c3d4e5f6a7b8c9d0e1f"': 'token="[SECRET]"',
        "a mistyped 4111111111111112 too": "a mistyped [CARD] too",
        "from 10.0.0.1@host.example on": "from [EMAIL] on",
        f"{make_prose(1, 30_000)} 078-00-1120": f"{make_prose(1, 30_000)} [ID]",
    }
    clean_texts = [
        None,
        "",
        "On 2024-05-01 at 10:30 we sold 1,250 units of version 2.0.1 for $19.99.",
    ]
    results = by_id(redact(documents(spark, [*redactions, *clean_texts]), tagger))
    assert [results[doc_id].text for doc_id in sorted(results)] == [
        *redactions.values(),
        *clean_texts,
    ]


def test_query_reports_rule_and_tagger_spans(spark, tmp_path):
    texts = [
        *TEXTS,
        f"é +1 (555) 010-4477, {CARD_NUMBER}, 1.2.3.4@a.bc and SSN 078-00-1120",
    ]
    tables_dir = write_tables(tmp_path, documents=enumerate(texts))
    results = by_id(queries.personal_data_spans(spark, tables_dir))
    for doc_id, text in enumerate(texts):
        spans = find_reference_spans(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = map(
            [kind for kind, _, _ in spans].count, ("email", "ip", "card", "phone")
        )
        tagger_suffix = ",id:63:74" if doc_id == len(TEXTS) else ""
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert results[doc_id] == (
            doc_id,
            *counts,
            digest,
            serialized_spans + tagger_suffix,
        )
    assert results[PRIVATE].n_email == 1 and results[len(TEXTS)][1:5] == (1, 1, 1, 1)


def test_tagger_learns_custom_entity_type(spark):
    examples = [
        (f"see B#{n} in the hall", [("badge", 4, 9), None]) for n in range(100, 130)
    ]
    examples += [("see page 123 in the book", None)]
    examples += [(None, [("badge", 0, 1)]), ("", [(None, 0, 1)])]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    train_df = spark.createDataFrame(examples, schema)
    docs_df = documents(spark, ["lost B#777 by the door"])
    assert with_pii_spans(docs_df, fit_tagger(train_df)).first().spans == [
        ("badge", 5, 10, False)
    ]
    assert with_pii_spans(docs_df, fit_tagger(train_df.limit(0))).first().spans == []
