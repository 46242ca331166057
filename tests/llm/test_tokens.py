"""Tests for token IDs and counts, compared with the tokenizer libraries run on full texts."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.llm import queries, token_store
from demandcast.llm.batches import mix64
from demandcast.llm.perfect_hash import hashes_to_buckets, find_pilots, hashes_to_slots
from demandcast.llm.token_counts import TokenCountCache
from demandcast.llm.token_store import TokenStore, write_token_store
from demandcast.llm.tokenizing import Encoder, TokenizerFile
from demandcast.sources.publishing import get_published_path
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS, by_id, documents, make_prose, table
from tests.support.failures import fail_first_attempt


def encode_with_reference_tokenizer(texts, name=queries.TOKENIZER):
    path, texts = os.path.join(os.environ["TOKENIZER_DIR"], name), [
        text or "" for text in texts
    ]
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    reference = tokenizers.Tokenizer.from_file(path)
    return [reference.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_encoder_matches_reference_for_each_tokenizer_type(tokenizer, name):
    tokenizer_file = TokenizerFile.read(name)
    expected = encode_with_reference_tokenizer(EDGE_CASE_TEXTS[1:], name)
    ids, lengths = Encoder(tokenizer_file).encode(pa.array(EDGE_CASE_TEXTS[1:]))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert tokenizer_file.splits_at_spaces == (name == queries.TOKENIZER)


def test_memoized_word_encoding_matches_full_text_encoding(tokenizer):
    reference = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    small_cache_encoder = Encoder(tokenizer, memo_bytes=200)
    fragments = st.sampled_from([*" \t\n\x0b\x0c\r\x1c\x85\xa0'sΣİ1.", "<|endoftext|>"])
    fragments |= st.text(max_size=3)

    @settings(max_examples=300)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1))
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert small_cache_encoder.encode(pa.array(texts))[0].tolist() == sum(
            expected, []
        )
        assert small_cache_encoder.count(pa.array(texts)).tolist() == list(
            map(len, expected)
        )

    assert_matches_reference()


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 70_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    hashes = mix64(np.arange(size, dtype=np.uint64) * 7)
    slots = hashes_to_slots(
        hashes, find_pilots(hashes)[hashes_to_buckets(hashes, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_token_order_is_preserved_across_task_retries(
    spark, tokenizer, corpus_tables, monkeypatch
):
    monkeypatch.setattr(token_store, "slices", fail_first_attempt(token_store.slices))
    actual = by_id(queries.stored_token_ids(spark, corpus_tables))
    offset = 0
    assert len(actual) == len(TEXTS)
    for doc_id, ids in enumerate(encode_with_reference_tokenizer(TEXTS)):
        checksum = zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
        assert actual[doc_id] == (doc_id, offset, len(ids) + 1, checksum)
        offset += len(ids) + 1


@pytest.mark.parametrize(("end_id", "id_type"), [(1, "<u2"), (70_000, "<u4")])
def test_shards_store_raw_ids_and_support_point_lookups(
    spark, tokenizer, output, end_id, id_type
):
    keys = [-(2**63), -5, *range(0, 300, 3), 2**63 - 1]
    texts = [make_prose(key, key % 20) for key in keys]
    records = [*zip(keys, texts), (-5, texts[1]), (3, "zzz"), (None, "a")]
    docs_df = table(spark, "documents", reversed(records))
    write_token_store(docs_df, output, tokenizer, end_id, n_shards=4, keys_per_part=20)
    store = TokenStore.open(spark, output)
    expected = [[*ids, end_id] for ids in encode_with_reference_tokenizer(texts)]

    assert (store.id_type, len(store.shards), len(store.parts)) == (id_type, 4, 6)
    shard_bytes = b"".join(
        Path(get_published_path(spark, output), name).read_bytes()
        for name, _ in store.shards
    )
    assert np.frombuffer(shard_bytes, id_type).tolist() == sum(expected, [])
    assert [store.get(key).tolist() for key in keys] == expected
    assert all(store.get(key) is None for key in range(1, 300, 3))
    assert sorted(by_id(store.fetch(spark.range(8).toDF("doc_id")))) == [0, 3, 6]


def test_token_counts_match_reference(spark, tokenizer, corpus_tables):
    actual = by_id(queries.cached_token_counts(spark, corpus_tables))
    assert [actual[doc_id][1:] for doc_id in range(len(actual))] == [
        (len((text or "").encode()), len(ids), len(ids) > 2048)
        for text, ids in zip(TEXTS, encode_with_reference_tokenizer(TEXTS))
    ]


@pytest.mark.parametrize("few_misses", [0, 100])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tokenizer, output, few_misses
):
    def run_and_count_cache_entries(texts, name=queries.TOKENIZER):
        cache = TokenCountCache(spark, output, TokenizerFile.read(name))
        actual = by_id(cache.count_tokens(documents(spark, texts), few_misses))
        assert [actual[doc_id].n_tokens for doc_id in sorted(actual)] == [
            *map(len, encode_with_reference_tokenizer(texts, name))
        ]
        return spark.read.parquet(output).count()

    initial_texts = ["one two", " one\n\ntwo ", None, "", *["a copy"] * 50]
    assert run_and_count_cache_entries(initial_texts) == 3
    assert run_and_count_cache_entries([*initial_texts, "something new"]) == 4
    assert run_and_count_cache_entries(initial_texts, "byte_bpe_50k.json") == 8


def test_cache_hit_returns_stored_count(spark, tokenizer, output):
    # Seed a fake count so that the result can only come from a cache lookup.
    entry_df = spark.sql(
        "SELECT unhex(sha2('one two', 256)) AS content_digest, 777L AS n_tokens"
    )
    entry_df.write.parquet(f"{output}/tokenizer_digest={tokenizer.version}")
    counts_df = TokenCountCache(spark, output, tokenizer).count_tokens(
        documents(spark, ["one  two"])
    )
    assert counts_df.collect() == [(0, 8, 777)]


@pytest.mark.parametrize("few_misses", [0, 100])
def test_exact_duplicate_rows_are_encoded_and_cached_once(
    spark, tokenizer, output, few_misses
):
    records = (
        [(1, make_prose(1))] * 300
        + [(None, make_prose(2))] * 2
        + [(3, make_prose(3)), (4, make_prose(3))]
    )
    docs_df = table(spark, "documents", records).repartition(4)
    counts = (
        TokenCountCache(spark, output, tokenizer)
        .count_tokens(docs_df, few_misses)
        .collect()
    )
    lengths = map(len, encode_with_reference_tokenizer([text for _, text in records]))
    expected = Counter(
        (doc_id, length) for (doc_id, _), length in zip(records, lengths)
    )
    assert Counter((row.doc_id, row.n_tokens) for row in counts) == expected
    assert spark.read.parquet(output).count() == 3
