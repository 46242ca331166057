"""Tests for best-fit bin packing with conflict constraints."""

from collections import Counter, defaultdict
from random import Random

from demandcast.llm import queries
from demandcast.llm.packing import pack_best_fit
from tests.llm.corpus import COPIES, TEXTS
from tests.llm.test_tokens import encode_with_reference_tokenizer

ITEMS_SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"


def items(n_docs):
    """Generate skewed records: about a third share one source and a third share one cluster."""
    rng = Random(n_docs)
    sources = ["hot"] * 4 + [None, *"abcdefg"]
    clusters = [0] * 20 + [None, *range(1, 40)]
    return [
        (doc_id, rng.randint(1, 130), rng.choice(sources), rng.choice(clusters))
        for doc_id in range(n_docs)
    ]


def assert_valid_packing(pieces, doc_lengths, capacity):
    """Assert that each token is packed exactly once and no bin has an overflow, gap or conflict."""
    pieces_by_bin = defaultdict(list)
    spans_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_bin[piece.bin_id].append(piece)
        spans_by_doc[piece.doc_id].append(
            (piece.piece_no, piece.token_start, piece.n_tokens)
        )
    assert {doc_id: sorted(spans) for doc_id, spans in spans_by_doc.items()} == {
        doc_id: [
            (i, start, min(capacity, length - start))
            for i, start in enumerate(range(0, length, capacity))
        ]
        for doc_id, length in doc_lengths.items()
    }
    for bin_pieces in pieces_by_bin.values():
        offset = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece.bin_offset):
            assert piece.bin_offset == offset
            offset += piece.n_tokens
        assert offset <= capacity
        for column in ("source", "cluster_id"):
            values = [
                piece[column] for piece in bin_pieces if piece[column] is not None
            ]
            assert len(values) == len(set(values))


def test_assigns_each_piece_to_best_fit_compatible_bin(spark):
    records, bins, expected = items(400), [], {}
    for doc_id, length, *conflict_keys in sorted(
        records, key=lambda r: (-((r[1] - 1) % 100), r[0])
    ):
        conflict_keys = set(conflict_keys) - {None}
        for start in range(0, length, 100):
            size = min(100, length - start)
            candidates = [
                (remaining, bin_id)
                for bin_id, (remaining, bin_keys) in enumerate(bins)
                if not bin_keys & conflict_keys
            ]
            remaining, bin_id = min(
                (candidate for candidate in candidates if candidate[0] >= size),
                default=(100, len(bins)),
            )
            bins += [(100, set())] * (bin_id == len(bins))
            bins[bin_id] = remaining - size, bins[bin_id][1] | conflict_keys
            expected[doc_id, start] = bin_id, 100 - remaining
    pieces = pack_best_fit(spark.createDataFrame(records, ITEMS_SCHEMA), 100).collect()
    assert {
        (p.doc_id, p.token_start): (p.bin_id, p.bin_offset) for p in pieces
    } == expected


def test_pools_are_balanced_and_independent_of_partitioning(spark):
    records = items(3000)
    items_df = spark.createDataFrame(records, ITEMS_SCHEMA)
    pieces = pack_best_fit(items_df, 100, pool_docs=500).collect()
    assert_valid_packing(
        pieces, {doc_id: length for doc_id, length, *_ in records}, 100
    )
    assert (
        max(Counter(piece.bin_id >> 32 for piece in pieces).values()) < len(pieces) / 5
    )
    assert sorted(pack_best_fit(items_df.repartition(3), 100, 500).collect()) == sorted(
        pieces
    )


def test_default_pool_size_has_under_two_percent_bin_overhead(spark):
    items_df = spark.createDataFrame(items(12_000), ITEMS_SCHEMA)
    multi_pool_bins, single_pool_bins = (
        packed_df.select("bin_id").distinct().count()
        for packed_df in (
            pack_best_fit(items_df, 100),
            pack_best_fit(items_df, 100, pool_docs=12_000),
        )
    )
    assert multi_pool_bins < 1.02 * single_pool_bins


def test_skips_rows_without_tokens_or_ids_and_deduplicates(spark):
    records = [
        (1, 0, "a", 1),
        (2, None, "a", 1),
        (None, 5, "a", 1),
        *[(3, 10, None, None)] * 2,
    ]
    pieces = pack_best_fit(
        spark.createDataFrame([*records, (3, 4, "a", 1)], ITEMS_SCHEMA), 5
    ).collect()
    assert_valid_packing(pieces, {3: 10}, 5)


def test_query_packs_all_document_tokens(spark, tokenizer, corpus_tables):
    pieces = queries.packed_sequences(spark, corpus_tables).collect()
    assert_valid_packing(
        pieces,
        {
            doc_id: len(token_ids) + 1
            for doc_id, token_ids in enumerate(encode_with_reference_tokenizer(TEXTS))
        },
        2048,
    )
    assert (
        len({piece.cluster_id for piece in pieces if piece.doc_id in COPIES[:2]}) == 1
    )
