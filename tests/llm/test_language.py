"""Tests for language identification, using synthetic languages."""

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from demandcast.llm import queries
from demandcast.llm.language import (
    NgramCounter,
    LanguageSettings,
    fit_language_model,
    identify_language,
    keep_known_languages,
)
from tests.llm.corpus import (
    FOREIGN,
    TABLES,
    TEXTS,
    by_id,
    documents,
    make_prose,
    table,
    write_tables,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def judged(spark, corpus_tables):
    return by_id(queries.language_predictions(spark, corpus_tables))


def test_classifies_held_out_texts_and_accepts_clean_prose(judged):
    for (doc_id, _, language, *_), (_, is_high_quality, _) in zip(
        TABLES["documents"], TABLES["labels"]
    ):
        row = judged[doc_id]
        assert row.held_out == is_held_out(doc_id) and 0 <= row.score <= 1
        assert language in (None, row.lang_pred)
        assert not (is_high_quality and row.rejected)


def test_only_texts_without_letters_are_undetermined(judged):
    for doc_id, text in enumerate(TEXTS):
        if not any(map(str.isalpha, text or "")):
            assert judged[doc_id][2:] == ("und", 0, True)
        else:
            assert judged[doc_id].lang_pred in ("north", "south", "east")


def test_rejects_unknown_language_by_centroid_distance(judged):
    assert judged[FOREIGN].rejected and judged[FOREIGN].score < 0.2


def test_held_out_labels_do_not_affect_predictions(spark, judged, tmp_path):
    records = [
        (doc_id, text, "wrong" if is_held_out(doc_id) else language, "other")
        for doc_id, text, language, *_ in reversed(TABLES["documents"])
    ]
    tables_dir = write_tables(tmp_path, documents=records)
    assert by_id(queries.language_predictions(spark, tables_dir)) == judged


def test_ngram_counts_match_reference_and_respect_text_boundaries():
    texts = ["Ab, AB!", "", "ж", "12", "ab"]
    counts, n_letters = NgramCounter(LanguageSettings(hash_bits=18))(pa.array(texts))
    for text, doc_counts in zip(texts, counts):
        padded = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        expected = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(doc_counts[doc_counts > 0]) == sorted(expected.values())
    assert list(n_letters) == [4, 0, 1, 0, 2]


def test_multi_script_language_gets_centroid_per_script(spark):
    language_labels = [("north", "both"), ("east", "both"), ("south", "south")] * 20
    records = [
        (i, make_prose(i, 300, language), label)
        for i, (language, label) in enumerate(language_labels)
    ]
    model = fit_language_model(table(spark, "documents", records))
    assert model.languages.count("both") > 1
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=1), 1, atol=1e-5)
    unseen_df = documents(
        spark,
        [make_prose(99, 300, "north"), make_prose(99, 300, "east"), make_prose(99, 3)],
    )
    predictions = identify_language(unseen_df, model).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("both", False)
    ] * 3
    assert min(predictions[0].score, predictions[1].score) > 0.85


CLEAN_TEXTS = [make_prose(seed, 200) for seed in range(120)]


def make_outlier_text(seed, n_noise_words=150):
    # Synthetic outlier: a few in-language words followed by noise in a seed-specific alphabet.
    rng = Random(seed)
    alphabet = [chr(0x4E00 + 13 * seed + i) for i in range(13)]
    noise_words = ("".join(rng.choices(alphabet, k=4)) for _ in range(n_noise_words))
    return " ".join([make_prose(seed, n_noise_words // 6), *noise_words])


def make_north_documents(spark, texts):
    return table(
        spark,
        "documents",
        [(doc_id, text, "north") for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize(
    "far",
    [
        [make_outlier_text(0)] * 61 + [make_outlier_text(1), make_outlier_text(2)],
        [make_outlier_text(seed) for seed in range(12)],
        [make_outlier_text(0, 600)] * 60,
    ],
    ids=["a third are copies", "many different ones", "copies alone in their band"],
)
def test_drops_frequent_outliers_and_keeps_clean_texts(spark, far):
    docs_df = make_north_documents(spark, CLEAN_TEXTS + far)
    retained_docs = by_id(keep_known_languages(docs_df, fit_language_model(docs_df)))
    assert sorted(retained_docs) == list(range(len(CLEAN_TEXTS)))


def test_duplicates_do_not_affect_model(spark):
    baseline_model, duplicates_model = (
        fit_language_model(
            make_north_documents(spark, CLEAN_TEXTS + [make_outlier_text(0)] * n)
        )
        for n in (1, 60)
    )
    for attr in ("idf", "centroids", "floors"):
        np.testing.assert_array_equal(
            getattr(baseline_model, attr), getattr(duplicates_model, attr)
        )
