"""Bin-pack documents into training sequences, keeping conflicting documents in separate bins.

Method: best-fit decreasing as in Ding et al., "Fewer truncations improve language modeling"
(2024), with the added constraint that no two documents in a bin share a source or duplicate cluster.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.cluster import get_shuffle_partitions
from demandcast.llm.tables import write_and_reload
from demandcast.llm.text import normalize_whitespace, text_or_empty
from demandcast.llm.tokenizing import TokenizerFile, with_token_count
from demandcast.settings import require_positive

_PLACEMENT_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("bin_id", "bin_offset", "piece_no", "token_start", "n_tokens")
    ]
)

# A bin id is the pool number followed by this many bits for the bin's index within the pool.
_BIN_BITS = 32


def _conflict_bitmaps(values: Sequence[Hashable]) -> list[int]:
    """Assign one bit to each repeated value. Unique values and nulls get 0 and never conflict."""
    repeated = (
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    )
    bit_by_value = {value: 1 << i for i, value in enumerate(repeated)}
    return [bit_by_value.get(value, 0) for value in values]


class _OpenBins:
    """Non-full bins as (free space, index, source bitmap, cluster bitmap), sorted by free space."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._open: list[tuple[int, int, int, int]] = []
        self._made = 0

    def place(self, size: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """Place a piece in the best-fitting conflict-free bin; return the bin index and offset."""
        for i in range(bisect_left(self._open, (size,)), len(self._open)):
            free_space, bin_index, sources, clusters = self._open[i]
            if not (sources & source_bit or clusters & cluster_bit):
                del self._open[i]
                break
        else:
            free_space = self._capacity
            bin_index = self._made
            sources = 0
            clusters = 0
            self._made += 1
        if free_space > size:
            insort(
                self._open,
                (
                    free_space - size,
                    bin_index,
                    sources | source_bit,
                    clusters | cluster_bit,
                ),
            )
        return bin_index, self._capacity - free_space


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("last_piece", "descending"), ("doc_id", "ascending")])
    first_bin_id = pool["pool"][0].as_py() << _BIN_BITS
    bitmaps = (
        _conflict_bitmaps(pool[name].to_pylist()) for name in ("source", "cluster_id")
    )
    bins = _OpenBins(capacity)
    row_indices = []
    placements = []
    for row, (length, source_bit, cluster_bit) in enumerate(
        zip(pool["n_tokens"].to_pylist(), *bitmaps)
    ):
        for piece_no, start in enumerate(range(0, length, capacity)):
            size = min(capacity, length - start)
            bin_index, offset = bins.place(size, source_bit, cluster_bit)
            row_indices.append(row)
            placements.append((first_bin_id + bin_index, offset, piece_no, start, size))
    packed = pool.select(["doc_id", "source", "cluster_id"]).take(row_indices)
    for field, values in zip(_PLACEMENT_SCHEMA, zip(*placements)):
        packed = packed.append_column(field, pa.array(values, field.type))
    return packed


def pack_best_fit(
    items: DataFrame, capacity: int = 2048, pool_docs: int = 4096
) -> DataFrame:
    """Pack ``items`` (doc_id, n_tokens, source, cluster_id) into bins of ``capacity`` tokens.

    Returns one row per piece: (doc_id, piece_no, token_start, n_tokens, bin_id, bin_offset,
    source, cluster_id). Only documents longer than a bin are split, into full bins and a remainder,
    so every token is placed exactly once.

    Documents are hash-partitioned by id into pools of about ``pool_docs``, which are packed
    independently. A huge source or cluster is thus spread across all pools, and the result is
    deterministic. Longer pieces are placed first; ties go to the lower id and the older bin.

    A null source or cluster never conflicts. Rows with a null id or no tokens are dropped, and
    duplicate ids keep only the longest row. Empty input returns no rows.
    """
    require_positive(capacity=capacity, pool_docs=pool_docs)
    item_struct = F.struct(
        F.col("n_tokens").cast("bigint").alias("n_tokens"), "source", "cluster_id"
    )
    deduplicated = items.groupBy(F.col("doc_id").cast("bigint")).agg(
        F.max(item_struct).alias("item")
    )
    valid_items = deduplicated.select("doc_id", "item.*").filter(
        "doc_id IS NOT NULL AND n_tokens > 0"
    )
    lengths = write_and_reload(valid_items, "lengths")
    n_pools = max(1, math.ceil(lengths.count() / pool_docs))
    pooled = lengths.selectExpr(
        "*",
        f"pmod(xxhash64(doc_id), {n_pools}) AS pool",
        f"(n_tokens - 1) % {capacity} + 1 AS last_piece",
    )
    dtypes = dict(lengths.dtypes)
    schema = [f"{name} {dtypes[name]}" for name in ("doc_id", "source", "cluster_id")]
    schema += [f"{name} bigint" for name in _PLACEMENT_SCHEMA.names]
    packed = (
        pooled.repartition(
            min(n_pools, get_shuffle_partitions(items.sparkSession)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(lambda pool: _pack_pool(pool, capacity), ", ".join(schema))
    )
    piece_cols = "doc_id", "piece_no", "token_start", "n_tokens"
    return packed.select(*piece_cols, "bin_id", "bin_offset", "source", "cluster_id")


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 2048
) -> DataFrame:
    """Count the tokens of (doc_id, source, text) rows and pack them with ``pack_best_fit``.

    Each document needs one extra end-of-document token, so null and empty texts take one token.
    Texts that differ only in whitespace form a duplicate cluster.
    """
    token_counts = with_token_count(docs.select("doc_id", "source", "text"), tokenizer)
    items = token_counts.select(
        "doc_id",
        "source",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        F.xxhash64(normalize_whitespace(text_or_empty())).alias("cluster_id"),
    )
    return pack_best_fit(items, capacity)
