"""Tests for the convolutional toxicity classifier, using synthetic insults."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm import queries
from demandcast.llm.batches import Words
from demandcast.llm.learning import SampleLimits, sample_texts
from demandcast.llm.toxicity import (
    ToxicityModel,
    WordFeatures,
    calibrate_thresholds,
    train_network,
)
from tests.llm.corpus import (
    INSULTS,
    TABLES,
    TEXTS,
    by_id,
    documents,
    make_prose,
    write_tables,
)

TOXICITY_LABELS = {
    doc_id: toxic for doc_id, _, toxic in TABLES["labels"] if toxic is not None
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def scored(spark, corpus_tables):
    return by_id(queries.toxicity_scores(spark, corpus_tables))


def test_classifies_held_out_documents_accurately(scored):
    assert len(scored) == len(TEXTS)
    for doc_id, row in scored.items():
        assert 0 <= row.score <= 1 and row.held_out == is_held_out(doc_id)
        assert (row.predicted, row.flagged) == (
            row.score >= 0.3,
            row.score >= row.threshold,
        )
    is_correct = [
        scored[doc_id].predicted == toxic
        for doc_id, toxic in TOXICITY_LABELS.items()
        if is_held_out(doc_id)
    ]
    assert np.mean(is_correct) > 0.98
    assert scored[TEXTS.index(None)].score == scored[TEXTS.index("")].score < 0.3


def test_scores_ignore_held_out_labels_languages_and_sources(spark, scored, tmp_path):
    labels = [
        (doc_id, 0, toxic ^ is_held_out(doc_id))
        for doc_id, toxic in TOXICITY_LABELS.items()
    ]
    docs = [(doc_id, text, "other", "other") for doc_id, text in enumerate(TEXTS)][::-1]
    tables = write_tables(tmp_path, documents=docs, labels=labels)
    rescored = by_id(queries.toxicity_scores(spark, tables))
    assert [rescored[doc_id].score for doc_id in scored] == pytest.approx(
        [row.score for row in scored.values()]
    )


def test_detects_insult_at_end_of_long_text_without_affecting_adjacent_texts():
    model = train_network(
        pa.array([TEXTS[doc_id] for doc_id in TOXICITY_LABELS]),
        np.array([*TOXICITY_LABELS.values()], bool),
    )
    long_text = make_prose(1, 50_000)
    texts = [
        f"{long_text} {INSULTS[0].upper()}!",
        "",
        "ka",
        f"{INSULTS[1]}s",
        long_text,
    ]
    scores = model.score(pa.array(texts))
    assert list(scores > 0.3) == [True, False, False, True, False]
    assert scores == pytest.approx(
        [model.score(pa.array([text]))[0] for text in texts], rel=1e-5
    )


def test_distinct_borderline_words_score_higher_than_one_repeated_word():
    borderline_words = [f"{letter}qx" for letter in "bcdfghjvwy"]
    rng = np.random.default_rng(0)

    def make_text(seed, extra_words):
        return " ".join(rng.permutation([*make_prose(seed, 80).split(), *extra_words]))

    def make_examples(seeds):
        # 20% of texts are toxic, with five borderline words; another 20% are non-toxic, with one.
        sampled_words = (
            rng.choice(borderline_words, (5, 1, 0, 0, 0)[seed % 5], False)
            for seed in seeds
        )
        return pa.array(map(make_text, seeds, sampled_words)), np.array(seeds) % 5 == 0

    model = train_network(*make_examples(range(600)))
    test_texts, test_labels = make_examples(range(600, 900))
    assert np.mean((model.score(test_texts) >= 0.3) == test_labels) > 0.97
    assert (
        model.score(
            pa.array([make_text(0, [word] * 5) for word in borderline_words])
        ).max()
        < 0.3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(0, 0.4, shape) for shape in [(6, 3), (2, 5, 4), 1, 3]]
    model = ToxicityModel(np.arange(6), rng.random(6), *parameters)
    embedding_ids = rng.integers(0, 6, (2, 9))
    features = WordFeatures(
        embedding_ids, model.ratios[embedding_ids], rng.integers(3, 5, 9)
    )
    words = Words(None, np.arange(9), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])

    def compute_loss():
        pooled = model.pool(words, model.convolve(words, model.embed(features))[1])
        scores = model.judge(words, pooled)[1]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, grad in zip(
        parameters, model.gradients(words, features, labels), strict=True
    ):
        for idx in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[idx] += 1e-7
            numerical_grad = (compute_loss() - base_loss) / 1e-7
            param[idx] -= 1e-7
            assert grad[idx] == pytest.approx(numerical_grad, abs=1e-5)


def test_thresholds_are_calibrated_per_language(spark):
    examples = [
        ("a", 0.705, 0),
        ("a", 0.9, 1),
        ("b", 0.02, 0),
        ("b", 0.125, 1),
        ("c", 0.8, 1),
    ]
    records = [
        (doc_id, *example)
        for doc_id, example in enumerate(examples * 5 + [("rare", 0.1, 1)])
    ]
    labeled_df = spark.createDataFrame(
        records, "doc_id long, lang string, score double, toxic int"
    )
    thresholds_df = calibrate_thresholds(
        labeled_df.drop("toxic"), labeled_df.select("doc_id", "toxic")
    )
    assert dict(thresholds_df.collect()) == {"a": 0.71, "b": 0.12, "c": 0.3}


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [f"text {i:04d}" for i in range(1000)] + ["a copy"] * 500
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id < 100")
    texts, labels = sample_texts(docs_df, labels_df, SampleLimits(texts=80))
    assert len(set(texts.to_pylist())) == 80 and 25 < sum(labels) < 55
    assert sample_texts(docs_df.repartition(3), labels_df, SampleLimits(texts=80)) == (
        texts,
        labels,
    )
    assert len(sample_texts(docs_df, labels_df, SampleLimits(bytes=95))[0]) == 10
