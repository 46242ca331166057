"""Tests for SimHash, Hamming search and connected components against brute-force references."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
import xxhash

from demandcast.llm import queries
from demandcast.llm.components import connected_components
from demandcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tests.llm.corpus import COPIES, TEXTS, by_id, make_prose


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_reference_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return {(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance}


def test_query_matches_all_pairs_comparison(spark, corpus_tables):
    fingerprints = list(map(fingerprint, TEXTS))
    components = find_reference_components(
        range(len(TEXTS)), find_reference_pairs(fingerprints, 2)
    )
    results = by_id(queries.simhash_groups(spark, corpus_tables))
    assert results == {
        i: (i, f"{fp:016x}", components[i]) for i, fp in enumerate(fingerprints)
    }
    assert {results[doc_id].component_id for doc_id in COPIES} == {COPIES[0]}
    assert results[TEXTS.index("")][1:] == ("0" * 16, TEXTS.index(None))


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_limit"),
    [(2, 2, None), (2, 2, 3), (3, 2, None), (5, 4, None), (1, 4, 2)],
)
def test_hamming_search_finds_all_pairs_in_dense_clusters(
    spark, distance, segments, bucket_limit
):
    rng = Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), i % 4)) for i in range(600)
    )
    fingerprints = list({rng.choice(centres) ^ mask for mask in flip_masks})
    signed_rows = [(i, fp - (fp >> 63 << 64)) for i, fp in enumerate(fingerprints)]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    pairs = find_hamming_pairs(
        fingerprints_df, SimHashSettings(3, distance, segments), bucket_limit
    ).collect()
    assert {tuple(sorted(pair)) for pair in pairs} == find_reference_pairs(
        fingerprints, distance
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [
        *pairwise(range(200)),
        *((999, leaf) for leaf in range(500, 700)),
        (5, 5),
        (1, 0),
    ]
    edges += [tuple(rng.sample(range(-150, 0), 2)) for _ in range(80)]
    results = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(results) == sorted(
        find_reference_components({*sum(edges, ())}, edges).items()
    )


def test_connected_high_degree_nodes_form_one_component(spark):
    edges_df = spark.range(2, 24_002).selectExpr("id AS a", "id % 2 AS b")
    components_df = connected_components(edges_df.union(spark.sql("SELECT 2L, 3L")))
    assert components_df.groupBy("component").count().collect() == [(0, 24_002)]


def test_large_duplicate_group_does_not_skew_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    docs_df = spark.range(36_000).selectExpr(
        "id AS doc_id", "string(greatest(id, 11999)) AS text"
    )
    groups = (
        near_duplicate_groups(docs_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        groups.component_id == groups.doc_id.where(groups.doc_id >= 12_000, 0)
    ).all()
    assert len(groups) == 36_000 and groups.task.value_counts().max() < 36_000 / 5


def test_text_retained_for_duplicate_id_is_independent_of_row_order(spark):
    rows = [
        (None, 1),
        (make_prose(1, 30), 1),
        (make_prose(2, 90), 1),
        ("a tie", 2),
        ("b tie", 2),
    ]

    def deduplicate(input_rows):
        docs_df = spark.createDataFrame(input_rows, "text string, doc_id long")
        return {
            doc_id: text for text, doc_id in drop_near_duplicates(docs_df).collect()
        }

    texts_by_id = deduplicate(rows)
    assert texts_by_id == deduplicate(rows[::-1])
    assert texts_by_id.keys() == {1, 2} and texts_by_id[1] == make_prose(2, 90)
