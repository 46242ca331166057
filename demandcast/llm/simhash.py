"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Methods: Charikar, "Similarity estimation techniques from rounding algorithms" (2002); Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import materialize
from demandcast.llm.components import connected_components
from demandcast.llm.tables import salted_left_join, write_and_reload
from demandcast.llm.text import WORD_PATTERN, extract_matches, text_or_empty
from demandcast.settings import require_positive

# Maximum number of hot buckets to broadcast. Larger sets use a shuffle join.
_BROADCAST_BUCKETS = 500_000


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size (``shingle_words``) and maximum Hamming distance of a match (``max_distance``).

    ``segments`` affects only performance: fewer segments mean more probes but smaller buckets.
    Two 32-bit segments keep buckets nearly empty for up to billions of documents.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2

    def __post_init__(self) -> None:
        require_positive(shingle_words=self.shingle_words)
        if self.segments not in (2, 4, 8) or self.max_distance < 0:
            raise ValueError("segments must be 2, 4 or 8, and max_distance at least 0")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint), setting each bit that is set in over half the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle, and a
    text without words has fingerprint 0. Shingles from rows with the same ``doc_id`` are combined.
    Rows with a null ``doc_id`` are dropped.
    """
    text = text_or_empty()
    ascii_lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    lower_text = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(ascii_lowered)
    shingle_sql = ", ".join(
        f"get(words, start + {offset})" for offset in range(shingle_words)
    )
    hashes = (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", extract_matches(lower_text, WORD_PATTERN).alias("words"))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) start",
        )
        .selectExpr(
            "doc_id",
            f"if(size(words) = 0, 0L, xxhash64(concat_ws(' ', {shingle_sql}))) AS h",
        )
    )
    # Each sum counts two bit positions at once, one in each half of a 64-bit integer.
    packed_sums = [
        F.expr(f"sum((h >>> {bit}) & {1 << 32 | 1}L) AS ones{bit}") for bit in range(32)
    ]
    bit_counts = hashes.groupBy("doc_id").agg(
        F.expr("count(*) DIV 2 AS half"), *packed_sums
    )
    counts_sql = ", ".join(f"ones{bit}" for bit in range(32))
    bits_sql = f"""transform(array({counts_sql}), (ones, bit) ->
        (bigint((ones & {2**32 - 1}L) > half) | (bigint((ones >>> 32) > half) << 32)) << bit)"""
    return bit_counts.selectExpr(
        "doc_id", f"aggregate({bits_sql}, 0L, (a, b) -> a | b) AS fingerprint"
    )


def _bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in bits)


def _hamming_ball(bits: Sequence[int], radius: int) -> Column:
    """Return an array of all XOR masks that flip at most ``radius`` of ``bits``."""
    masks = (
        _bitmask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    )
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")


@dataclass(frozen=True)
class _Segment:
    """A range of fingerprint bits with its own index, probed within Hamming distance ``radius``."""

    number: int
    bits: range
    radius: int

    @property
    def other_bits(self) -> list[int]:
        return [bit for bit in range(64) if bit not in self.bits]

    def keys(self, fingerprints_df: DataFrame, radius: int) -> DataFrame:
        """Expand each fingerprint to the index keys within ``radius`` bits of its segment key.

        For each pair of nearby keys, only the larger probes the smaller, which halves the probes.
        """
        segment_key = F.col("fingerprint").bitwiseAND(F.lit(_bitmask(self.bits)))
        exploded = fingerprints_df.withColumn(
            "flip", F.explode(_hamming_ball(self.bits, radius))
        )
        keyed = exploded.withColumn("key", segment_key.bitwiseXOR(F.col("flip"))).drop(
            "flip"
        )
        return keyed.filter(F.col("key") <= segment_key).withColumn(
            "segment", F.lit(self.number)
        )


def _segments(settings: SimHashSettings) -> list[_Segment]:
    """Split the fingerprint bits into segments and assign each a search radius.

    By the pigeonhole principle, every matching pair is within the radius of at least one segment.
    """
    width = 64 // settings.segments
    radius, remainder = divmod(settings.max_distance, settings.segments)
    segments = (
        _Segment(i, range(i * width, (i + 1) * width), radius - (i > remainder))
        for i in range(settings.segments)
    )
    return [segment for segment in segments if segment.radius >= 0]


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_hamming_pairs(
    fingerprints_df: DataFrame,
    settings: SimHashSettings,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all id pairs (a, b) within the maximum Hamming distance, possibly with duplicates.

    ``fingerprints_df`` holds (doc_id, fingerprint) with unique fingerprints. Hot buckets, those
    with more than ``max_bucket_size`` entries, are not scanned. Their probes also enumerate the
    Hamming ball of the remaining bits and look up full fingerprints, which finds the same pairs at
    a cost per probe that is independent of bucket size. The default limit is the size of that ball,
    the break-even point between the two strategies.
    """
    segments = _segments(settings)
    max_distance = settings.max_distance
    if max_bucket_size is None:
        n_other_bits = len(segments[0].other_bits)
        max_bucket_size = sum(
            math.comb(n_other_bits, n_flips) for n_flips in range(max_distance + 1)
        )
    bucket_cols = ["segment", "key"]
    index = _union(segment.keys(fingerprints_df, 0) for segment in segments)
    probes = _union(
        segment.keys(fingerprints_df, segment.radius) for segment in segments
    )

    full_key_pairs = []
    bucket_sizes = index.groupBy(*bucket_cols).count()
    hot_buckets = materialize(
        bucket_sizes.filter(F.col("count") > max_bucket_size).drop("count")
    )
    if n_hot_buckets := hot_buckets.count():
        hot_buckets = (
            F.broadcast(hot_buckets)
            if n_hot_buckets <= _BROADCAST_BUCKETS
            else hot_buckets
        )
        hot_probes = probes.join(hot_buckets, bucket_cols, "left_semi")
        full_key_pairs = [
            _find_pairs_by_full_key(hot_probes, fingerprints_df, segment, max_distance)
            for segment in segments
        ]
        index, probes = (
            df.join(hot_buckets, bucket_cols, "left_anti") for df in (index, probes)
        )

    entries = index.selectExpr(*bucket_cols, "doc_id AS b", "fingerprint AS found")
    verified_pairs = probes.join(entries, bucket_cols).filter(
        f"bit_count(fingerprint ^ found) BETWEEN 1 AND {max_distance}"
    )
    return _union([verified_pairs.selectExpr("doc_id AS a", "b"), *full_key_pairs])


def _find_pairs_by_full_key(
    probes: DataFrame, fingerprints_df: DataFrame, segment: _Segment, max_distance: int
) -> DataFrame:
    """Expand each probe key to all full fingerprints within ``max_distance`` and join on them."""
    other_bits_sql = f"(fingerprint & {_bitmask(segment.other_bits)}L)"
    candidates = (
        probes.filter(F.col("segment") == segment.number)
        .withColumn("flip", F.explode(_hamming_ball(segment.other_bits, max_distance)))
        .selectExpr(
            "doc_id AS a", "fingerprint", f"key | ({other_bits_sql} ^ flip) AS found"
        )
        .filter(f"bit_count(fingerprint ^ found) BETWEEN 1 AND {max_distance}")
    )
    entries = fingerprints_df.selectExpr("doc_id AS b", "fingerprint AS found")
    return candidates.join(entries, "found").select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), labelling each component by its minimum id.

    The result has one row per non-null id. Null and empty texts share fingerprint 0 and therefore
    one group. Fingerprints are deduplicated before the search, so any number of exact duplicates
    costs only one row. Empty input returns no rows.
    """
    fingerprints_df = write_and_reload(
        fingerprints(docs, settings.shingle_words), "fingerprints"
    )
    distinct_df = write_and_reload(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct",
    )
    components = connected_components(find_hamming_pairs(distinct_df, settings))
    groups = distinct_df.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    members = salted_left_join(fingerprints_df, groups, "fingerprint", "doc_id")
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, unchanged.

    If several rows share that id, keep the longest text, breaking ties by text hash so the chosen
    text is deterministic. Rows with null ids are dropped. Empty input returns no rows.
    """
    canonical_ids = (
        near_duplicate_groups(docs, settings)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rank = F.struct(F.length("text"), F.xxhash64("text")).alias("rank")
    candidates = docs.select("doc_id", rank, F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    return (
        candidates.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
