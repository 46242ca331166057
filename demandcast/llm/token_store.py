"""Token ID storage for a corpus, with a perfect-hash index for constant-time document lookup.

A store is a directory with three types of file:

- ``shard-*.ids``: raw little-endian token IDs, 16-bit if the vocabulary fits and 32-bit otherwise.
  Documents are sorted by ascending ``doc_id``, within and across shards.
- ``index-*.mph``: keys are hash-partitioned into files of bounded size. Each file contains its
  pilots, followed by one ``RECORD`` per key in the slot assigned by the perfect hash.
- ``manifest.json``: the token ID dtype and the names and sizes of those files, in order.

Each task attempt writes to a unique file name, and the manifest lists only files from attempts
that Spark accepted, so executor loss and task retries cannot corrupt a store. Tasks and readers
access the files through PyArrow, which reads its credentials from the environment.
"""

from __future__ import annotations

import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.cluster import get_shuffle_partitions
from demandcast.llm.batches import mix64, lengths_to_offsets, concat_ranges, slices
from demandcast.llm.perfect_hash import (
    PILOT,
    bucket_count,
    hashes_to_buckets,
    find_pilots,
    hashes_to_slots,
)
from demandcast.llm.tables import write_and_reload
from demandcast.llm.text import text_or_empty
from demandcast.llm.tokenizing import ENCODE_BYTES, TokenizerFile, make_encoder_provider
from demandcast.sources.publishing import publish, get_published_path
from demandcast.sources.storage import Folder, get_task_file_system

# The fingerprint is a bijective hash of the key, so lookups never return false positives.
RECORD = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<u4")]
)

# Block size in tokens. Documents that start in the same block are fetched in a single read.
_READ_IDS = 1 << 20

_PLACES = "doc_id bigint, shard int, offset bigint, n_tokens bigint"


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.astype(np.int64).view(np.uint64))


def _part_number(n_parts: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_parts).alias("part")


def _select_doc_ids(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), *extra_cols
    )


@dataclass(frozen=True)
class TokenStore:
    """Store reader. ``shards`` lists (file, global token offset); ``parts`` lists (file, key count)."""

    uri: str
    id_type: str
    shards: list[tuple[str | None, int]]
    parts: list[tuple[str | None, int]]

    @classmethod
    def open(cls, spark: SparkSession, output: str) -> TokenStore:
        """Open the latest store published to ``output``."""
        folder = Folder(spark, get_published_path(spark, output))
        manifest = json.loads(folder.read_text("manifest.json"))
        return cls(
            folder.uri, manifest["id_type"], manifest["shards"], manifest["parts"]
        )

    def _read(
        self, name: str, kind: np.dtype | str, count: int, byte_offset: int
    ) -> np.ndarray:
        fs, root = get_task_file_system(self.uri)
        with fs.open_input_file(f"{root}/{name}") as file:
            return np.frombuffer(
                file.read_at(count * np.dtype(kind).itemsize, byte_offset), kind
            )

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        byte_offset = offset * np.dtype(self.id_type).itemsize
        return self._read(self.shards[shard][0], self.id_type, count, byte_offset)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token IDs, or None if not found. Uses three reads and no Spark job."""
        name, n_keys = self.parts[zlib.crc32(str(doc_id).encode()) % len(self.parts)]
        if not n_keys:
            return None
        key_hash = _fingerprints(np.array([doc_id]))
        pilot = self._read(
            name, PILOT, 1, int(hashes_to_buckets(key_hash, n_keys)[0]) * PILOT.itemsize
        )
        slot = int(hashes_to_slots(key_hash, pilot, n_keys)[0])
        byte_offset = bucket_count(n_keys) * PILOT.itemsize + slot * RECORD.itemsize
        fingerprint, offset, shard, length = self._read(name, RECORD, 1, byte_offset)[
            0
        ].item()
        return (
            self._read_ids(shard, offset, length)
            if fingerprint == int(key_hash[0])
            else None
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, shard, offset, n_tokens) for each distinct key found in the store."""

        def lookup_partition(group: pa.Table) -> pa.Table:
            name, n_keys = self.parts[group["part"][0].as_py()]
            doc_ids = group["doc_id"].to_numpy()
            matches = np.zeros(0, RECORD)
            is_present = np.zeros(len(doc_ids), bool)
            if n_keys:
                pilots = self._read(name, PILOT, bucket_count(n_keys), 0)
                records = self._read(name, RECORD, n_keys, pilots.nbytes)
                hashes = _fingerprints(doc_ids)
                matches = records[
                    hashes_to_slots(
                        hashes, pilots[hashes_to_buckets(hashes, n_keys)], n_keys
                    )
                ]
                is_present = matches["fingerprint"] == hashes
                matches = matches[is_present]
            columns = (
                doc_ids[is_present],
                matches["shard"],
                matches["offset"],
                matches["length"].astype(int),
            )
            return pa.table(list(columns), ["doc_id", "shard", "offset", "n_tokens"])

        lookup_keys = (
            _select_doc_ids(keys)
            .distinct()
            .select("doc_id", _part_number(len(self.parts)))
        )
        return lookup_keys.groupBy("part").applyInArrow(lookup_partition, _PLACES)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for each distinct key found in the store.

        ``start`` is the document's global token offset. ``ids`` is encoded as little-endian uint32,
        regardless of the stored dtype. Missing and null keys are dropped.
        """

        def read_block(group: pa.Table) -> pa.Table:
            shard = group["shard"][0].as_py()
            offsets = group["offset"].to_numpy()
            lengths = group["n_tokens"].to_numpy()
            min_offset = int(offsets.min())
            block = self._read_ids(
                shard, min_offset, int((offsets + lengths).max()) - min_offset
            )
            ids = block[concat_ranges(offsets - min_offset, lengths)].astype("<u4")
            payloads = [
                doc_tokens.tobytes()
                for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
            ]
            columns = (
                group["doc_id"],
                offsets + self.shards[shard][1],
                lengths,
                pa.array(payloads),
            )
            return pa.table(list(columns), ["doc_id", "start", "n_tokens", "ids"])

        locations = self.locate(keys).withColumn(
            "stretch", F.expr(f"offset DIV {_READ_IDS}")
        )
        partitioned = locations.repartition(
            get_shuffle_partitions(keys.sparkSession), "shard", "stretch"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return partitioned.groupBy("shard", "stretch").applyInArrow(read_block, schema)


def _write_shards(
    docs: DataFrame,
    uri: str,
    tokenizer: TokenizerFile,
    end_id: int,
    id_type: str,
    n_shards: int,
) -> DataFrame:
    """Tokenize and write one ``doc_id`` range per task; return each document's location and file."""
    get_encoder = make_encoder_provider(docs.sparkSession, tokenizer)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
        tokens_written, last_doc_id = 0, None
        fs, root = get_task_file_system(uri)
        with fs.open_output_stream(f"{root}/{name}") as file:
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                is_first = np.concatenate(
                    [[doc_ids[0] != last_doc_id], doc_ids[1:] != doc_ids[:-1]]
                )
                batch, last_doc_id, length_chunks = (
                    batch.filter(is_first),
                    doc_ids[-1],
                    [np.zeros(0, int)],
                )
                for texts in slices(batch["text"].cast(pa.string()), ENCODE_BYTES):
                    ids, lengths = get_encoder().encode(texts)
                    file.write(
                        np.insert(ids, np.cumsum(lengths), end_id).astype(id_type)
                    )
                    length_chunks.append(lengths + 1)
                lengths = np.concatenate(length_chunks)
                offsets = tokens_written + lengths_to_offsets(lengths)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), shard, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": lengths,
                        "file": pa.repeat(name, len(batch)),
                    }
                )

    partitioned = _select_doc_ids(
        docs, text_or_empty().alias("text")
    ).repartitionByRange(n_shards, "doc_id")
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "text")
    return write_and_reload(
        sorted_docs.mapInArrow(write_shard, f"{_PLACES}, file string"), "token-places"
    )


def _write_index(
    locations: DataFrame, uri: str, n_parts: int
) -> list[tuple[str | None, int]]:
    """Build and write the perfect hash for each index partition in parallel."""

    def write_partition(group: pa.Table) -> pa.Table:
        hashes = _fingerprints(group["doc_id"].to_numpy())
        pilots, n_keys = find_pilots(hashes), len(hashes)
        slots = hashes_to_slots(
            hashes, pilots[hashes_to_buckets(hashes, n_keys)], n_keys
        )
        values = hashes, *(
            group[name].to_numpy() for name in ("offset", "shard", "n_tokens")
        )
        records = np.zeros(n_keys, RECORD)
        records[slots] = np.rec.fromarrays(values, dtype=RECORD)
        part = group["part"][0].as_py()
        name = f"index-{part:06d}-{uuid.uuid4().hex[:12]}.mph"
        fs, root = get_task_file_system(uri)
        with fs.open_output_stream(f"{root}/{name}") as file:
            file.write(pilots.tobytes() + records.tobytes())
        return pa.table({"part": [part], "file": [name], "n_keys": [n_keys]})

    partitioned = (
        locations.drop("file")
        .select("*", _part_number(n_parts))
        .repartition(n_parts, "part")
    )
    index_files = partitioned.groupBy("part").applyInArrow(
        write_partition, "part bigint, file string, n_keys bigint"
    )
    parts = {part: (name, n_keys) for part, name, n_keys in index_files.collect()}
    return [parts.get(part, (None, 0)) for part in range(n_parts)]


def write_token_store(
    docs: DataFrame,
    output: str,
    tokenizer: TokenizerFile,
    end_id: int,
    n_shards: int | None = None,
    keys_per_part: int = 65_536,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and publish the store to ``output``.

    ``n_shards`` defaults to the session's shuffle partition count. Only one row per file is
    collected to the driver.

    A null or empty text is stored as just ``end_id``. Rows are deduplicated by ``doc_id``, keeping
    the text that sorts first, and rows with a null ``doc_id`` are dropped. Empty input produces an
    empty store.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError(f"end_id must fit 32 bits without a sign, got {end_id}")
    spark = docs.sparkSession
    n_shards = n_shards or get_shuffle_partitions(spark)
    id_type = "<u2" if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    with publish(spark, output) as path:
        folder = Folder(spark, path)
        folder.make("")
        locations = _write_shards(
            docs, folder.uri, tokenizer, end_id, id_type, n_shards
        )
        shard_files, shard_sizes, n_docs = [None] * n_shards, np.zeros(n_shards, int), 0
        shard_stats = locations.groupBy("shard", "file").agg(
            F.sum("n_tokens"), F.count("*")
        )
        for shard, name, n_tokens, n_shard_docs in shard_stats.collect():
            shard_files[shard], shard_sizes[shard], n_docs = (
                name,
                n_tokens,
                n_docs + n_shard_docs,
            )
        manifest = {
            "tokenizer": tokenizer.version,
            "end_id": end_id,
            "id_type": id_type,
            "shards": list(zip(shard_files, lengths_to_offsets(shard_sizes).tolist())),
            "parts": _write_index(
                locations, folder.uri, max(1, math.ceil(n_docs / keys_per_part))
            ),
        }
        folder.write_text("manifest.json", json.dumps(manifest))
    return TokenStore.open(spark, output)
