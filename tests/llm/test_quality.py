"""Tests for the quality rules and the weak-label classifier."""

import math
import re

import duckdb
import numpy as np
import pytest

from demandcast.llm import queries
from demandcast.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    select_trusted_documents,
)
from demandcast.llm.weak_labels import ABSTAIN, BAD, GOOD, estimate_label_model
from tests.llm.corpus import TABLES, TEXTS, by_id, documents, make_prose

QUALITY_LABELS = {
    doc_id: bool(quality)
    for doc_id, quality, _ in TABLES["labels"]
    if quality is not None
}


@pytest.fixture(scope="module")
def judged(spark, corpus_tables):
    return by_id(queries.likelihood_quality(spark, corpus_tables))


def test_text_statistics_match_reference_sql(judged, corpus_tables):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{corpus_tables}/documents.parquet'"
        )
        expected = conn.sql(queries.TEXT_STATISTICS_SQL).fetchall()
    assert sorted(row[:7] for row in judged.values()) == sorted(expected)


def test_text_statistics_match_known_values(judged):
    def get_stats(text):
        return judged[TEXTS.index(text)][1:8]

    assert get_stats(None) == get_stats("") == (0, 0, 0, 0, 0, True, False)
    assert get_stats("same line\nsame line\n\n\nsame line \nsame line")[:5] == (
        8,
        32,
        0,
        2,
        8,
    )
    assert get_stats("a b c d e f a b c d e f g a b c d e") == (
        18,
        18,
        0,
        0,
        17,
        True,
        False,
    )


def test_log_ratio_drops_low_quality_texts_that_pass_base_rules(judged):
    assert {doc_id: judged[doc_id].kept for doc_id in QUALITY_LABELS} == QUALITY_LABELS
    assert sum(not (row.base_failed or row.kept) for row in judged.values()) > 10


def test_log_ratios_match_reference_implementation(spark):
    texts = ["a b a", "a, c", "", "d"]
    rules = QualityRules(buckets=4096, smoothing=1)
    tokens_by_doc = [re.findall(r"\w+|,", text) for text in texts]
    ngrams_by_doc = [[*tokens, *zip(tokens, tokens[1:])] for tokens in tokens_by_doc]
    raw_ngrams = sum(ngrams_by_doc, [])
    trusted_ngrams = ngrams_by_doc[0] * 500

    def compute_log_ratio(ngram):
        raw_prob = (raw_ngrams.count(ngram) + 1) / (len(raw_ngrams) + 4096)
        return math.log(
            (trusted_ngrams.count(ngram) + 4096 * raw_prob)
            / (len(trusted_ngrams) + 4096)
            / raw_prob
        )

    trusted_df = documents(spark, texts[:1] * 500)
    results = by_id(apply_quality_rules(documents(spark, texts), trusted_df, rules))
    for doc_id, ngrams in enumerate(ngrams_by_doc):
        mean_log_ratio = sum(map(compute_log_ratio, ngrams)) / max(len(ngrams), 1)
        assert results[doc_id].n_grams == len(ngrams)
        assert results[doc_id].log_ratio == pytest.approx(mean_log_ratio, abs=1e-6)


def test_thresholds_are_inclusive_and_empty_trusted_set_gives_zero_log_ratio(spark):
    repetitive_prefix = "p q r s t u p q r s t "
    texts = [
        make_prose(1, 9),
        make_prose(1, 10),
        repetitive_prefix + make_prose(1, 38),
        repetitive_prefix + make_prose(1, 39),
    ]
    rules = QualityRules(min_log_ratio=0)
    results = by_id(
        apply_quality_rules(documents(spark, texts), documents(spark, []), rules)
    )
    assert [(results[i].kept, results[i].log_ratio) for i in range(4)] == [
        (False, 0),
        (True, 0),
    ] * 2


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_selects_each_trusted_document_once(spark, broadcast_ids):
    docs_df = documents(spark, ["a"] * 500)
    ids_df = docs_df.union(docs_df).filter("doc_id < 300")
    assert sorted(
        by_id(select_trusted_documents(docs_df, ids_df, broadcast_ids))
    ) == list(range(300))


def test_em_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = rng.random(40_000) < 0.7
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    votes = np.where(is_correct == true_labels[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = estimate_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.prior[1] == pytest.approx(0.7, abs=0.015)
    majority_vote = (votes == GOOD).sum(axis=1) >= (votes == BAD).sum(axis=1)
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > np.mean(
        majority_vote == true_labels
    )


def test_weak_labels_alone_separate_high_and_low_quality_texts(spark, corpus_tables):
    results = by_id(queries.weak_label_quality(spark, corpus_tables))
    assert {doc_id: results[doc_id].kept for doc_id in QUALITY_LABELS} == QUALITY_LABELS
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.5)
        for row in results.values()
    )
    assert (
        results[TEXTS.index(None)][1:] == results[TEXTS.index("")][1:] == (0, False, 0)
    )
    assert results[len(TEXTS) - 1].kept
