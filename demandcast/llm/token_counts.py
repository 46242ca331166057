"""Cached token counts, to avoid re-encoding a text with the same tokenizer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.tables import salted_left_join, write_and_reload
from demandcast.llm.text import text_or_empty
from demandcast.llm.tokenizing import TokenizerFile, with_token_count
from demandcast.sources.storage import Folder
from demandcast.sources.tables import to_ddl, empty_table

_CACHE_SCHEMA = {
    "content_digest": "binary",
    "n_tokens": "bigint",
    "tokenizer_digest": "string",
}

# Maximum number of cache misses whose ids are broadcast. Above this, the texts are shuffled.
CACHE_MISS_THRESHOLD = 16_384


class TokenCountCache:
    """A Parquet table of token counts, keyed by content digest and partitioned by tokenizer version.

    The table is append-only. Duplicate entries from separate runs are identical, so interrupted
    and concurrent runs are safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, tokenizer: TokenizerFile
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._tokenizer = tokenizer
        self._version = tokenizer.version

    def entries(self) -> DataFrame:
        """Return the (content_digest, n_tokens) rows currently cached for this tokenizer version."""
        if self._folder.exists(f"tokenizer_digest={self._version}"):
            all_entries = self._spark.read.schema(to_ddl(_CACHE_SCHEMA)).parquet(
                self._folder.path
            )
        else:
            all_entries = empty_table(self._spark, _CACHE_SCHEMA)
        version_entries = all_entries.filter(F.col("tokenizer_digest") == self._version)
        return version_entries.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def count_tokens(
        self, docs: DataFrame, broadcast_threshold: int = CACHE_MISS_THRESHOLD
    ) -> DataFrame:
        """Return (doc_id, n_bytes, n_tokens) for every row, after caching any missing counts.

        Each distinct uncached text is encoded once, in full, however many ids share it. Null text
        is treated as empty. Duplicate rows and rows with null ids are preserved. Empty input
        returns no rows.
        """
        text = text_or_empty()
        keyed_docs = docs.select(
            "doc_id",
            text.alias("text"),
            # Hash both columns to distinguish rows that share only a text or only an id.
            F.xxhash64("doc_id", text).alias("row_key"),
        )
        digest = F.unhex(F.sha2(self._tokenizer.normalise(F.col("text")), 256))
        n_bytes = F.octet_length("text").cast("bigint")
        digests = write_and_reload(
            keyed_docs.select(
                "doc_id",
                "row_key",
                n_bytes.alias("n_bytes"),
                digest.alias("content_digest"),
            ),
            "digests",
        )
        self._add_misses(keyed_docs, digests, broadcast_threshold)
        # Materialize the counts first: AQE cannot split residual skew in a join with an aggregate.
        cached_counts = self.entries().join(
            digests.select("content_digest").distinct(), "content_digest"
        )
        doc_counts = salted_left_join(
            digests,
            write_and_reload(cached_counts, "counts"),
            "content_digest",
            "row_key",
        )
        return doc_counts.select("doc_id", "n_bytes", "n_tokens")

    def _add_misses(
        self, keyed_docs: DataFrame, digests: DataFrame, broadcast_threshold: int
    ) -> None:
        """Encode one row per uncached digest and append its token count to the cache.

        Exact duplicate rows have no distinguishing key, so their texts must be deduplicated by an
        aggregation. They are processed separately so that all other texts avoid that shuffle.
        """
        row_counts = digests.groupBy("content_digest", "row_key", "doc_id").count()
        first_row = F.expr(
            "min(struct(count > 1 AS repeated, row_key AS miss_key, doc_id AS miss_id))"
        )
        representatives = row_counts.groupBy("content_digest").agg(
            first_row.alias("first")
        )
        uncached = representatives.join(self.entries(), "content_digest", "left_anti")
        misses = write_and_reload(
            uncached.select("content_digest", "first.*"), "misses"
        )
        for has_duplicates, n_misses in misses.groupBy("repeated").count().collect():
            join_strategy = (
                "broadcast" if n_misses <= broadcast_threshold else "shuffle_hash"
            )
            miss_keys = misses.filter(F.col("repeated") == has_duplicates).hint(
                join_strategy
            )
            matched_docs = keyed_docs.join(
                miss_keys, F.expr("row_key = miss_key AND doc_id <=> miss_id")
            )
            texts = matched_docs.select("content_digest", "text")
            self._append(texts.distinct() if has_duplicates else texts)

    def _append(self, texts: DataFrame) -> None:
        counts = with_token_count(texts, self._tokenizer).select(
            "content_digest", "n_tokens", F.lit(self._version).alias("tokenizer_digest")
        )
        counts.write.parquet(
            self._folder.path, mode="append", partitionBy="tokenizer_digest"
        )
