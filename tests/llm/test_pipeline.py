"""End-to-end tests that check the output of each corpus pipeline stage."""

import pytest

import corpus_pipeline
from demandcast.llm.tables import read_documents, write_and_reload
from tests.llm import corpus
from tests.llm.corpus import (
    COPIES,
    EMAIL,
    FOREIGN,
    LEAKS,
    PRIVATE,
    TABLES,
    TEXTS,
    by_id,
)
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_simhash import (
    fingerprint,
    find_reference_components,
    find_reference_pairs,
)
from tests.llm.test_tokens import encode_with_reference_tokenizer


@pytest.fixture(scope="module")
def stages(spark, tokenizer, corpus_tables):
    results = [read_documents(spark, corpus_tables)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(write_and_reload(stage(spark, results[-1], corpus_tables), name))
    return results


def test_all_stages_except_last_preserve_schema(stages):
    assert len(stages) == 6 and all(df.dtypes == stages[0].dtypes for df in stages[:-1])


def test_each_filter_drops_expected_documents_and_keeps_clean_ones(stages):
    raw, language_filtered, deduplicated, decontaminated = map(by_id, stages[:4])
    assert {FOREIGN, TEXTS.index(None), TEXTS.index("")}.isdisjoint(language_filtered)
    doc_ids = sorted(language_filtered)
    components = find_reference_components(
        range(len(doc_ids)),
        find_reference_pairs([fingerprint(TEXTS[doc_id]) for doc_id in doc_ids], 2),
    )
    assert set(deduplicated) == {doc_ids[root] for root in components.values()}
    assert set(COPIES) <= set(language_filtered) and set(COPIES) & set(
        deduplicated
    ) == {COPIES[0]}
    assert deduplicated.keys() - decontaminated.keys() == set(LEAKS)
    assert all(
        decontaminated[doc_id] == raw[doc_id]
        for doc_id, is_high_quality, _ in TABLES["labels"]
        if is_high_quality
    )


def test_redacts_only_pii(stages):
    decontaminated, redacted = map(by_id, stages[3:5])
    expected = decontaminated.pop(PRIVATE).text.replace(EMAIL, "[EMAIL]")
    assert (redacted[PRIVATE].text, redacted.pop(PRIVATE).n_chars) == (
        expected,
        len(expected),
    )
    assert redacted == decontaminated


def test_packs_redacted_texts(spark, stages, corpus_tables):
    redacted = stages[4].collect()
    pieces = stages[5].collect()
    encoded = encode_with_reference_tokenizer([row.text for row in redacted])
    assert_valid_packing(
        pieces,
        {row.doc_id: len(token_ids) + 1 for row, token_ids in zip(redacted, encoded)},
        2048,
    )
    assert sorted(corpus_pipeline.run(spark, corpus_tables).collect()) == sorted(pieces)


def test_empty_tables_produce_no_sequences(spark, tokenizer, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_tables(tmp_path)).count() == 0
