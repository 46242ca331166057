"""Tokenizer loading and batch text encoding within Spark tasks."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession

from demandcast.llm.batches import (
    Words,
    add_text_columns,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)
from demandcast.llm.text import normalize_whitespace

# Used to check whether a tokenizer encodes words independently, ignoring surrounding whitespace.
_PROBE_TEXT = " Two  words,\tit's\n\n1 2.5\r\n\x0b(x) \N{COMBINING TILDE}e\x0c- - New York 字 字 . "

# When the cached words exceed this many bytes, the newer half is evicted.
_WORD_CACHE_BYTES = 32 << 20

# Each lookup scans the word cache, so texts are encoded in large chunks to amortize the cost.
ENCODE_BYTES = 8 << 20


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialized with the job so executors need no local copy of the file.

    Texts are encoded in full, without BOS/EOS tokens, truncation or padding.
    """

    content: bytes
    is_sentencepiece: bool
    vocabulary_size: int
    splits_at_spaces: bool

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

        ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model file, got {name}")
        content = path.read_bytes()
        if path.suffix == ".model":
            vocab_size = sentencepiece.SentencePieceProcessor(
                model_proto=content
            ).vocab_size()
            return cls(content, True, vocab_size, False)
        tokenizer = _load_json(content)
        return cls(
            content,
            False,
            max(tokenizer.get_vocab().values()) + 1,
            _supports_per_word_encoding(tokenizer),
        )

    @property
    def version(self) -> str:
        """SHA-256 digest of the file content and the tokenizer library's name and version."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        library_tag = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(library_tag.encode() + self.content).hexdigest()

    def normalise(self, text: Column) -> Column:
        """Normalize whitespace in ``text`` if doing so is known not to affect tokenization."""
        return normalize_whitespace(text) if self.splits_at_spaces else text


def _load_json(content: bytes) -> tokenizers.Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_per_word_encoding(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether per-word encoding produces the same token IDs as encoding the full text."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    text_encoding = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    word_encoding = tokenizer.encode(
        _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
    )
    return text_encoding.ids == word_encoding.ids and all(
        token.split() == [token] for token in added_tokens
    )


class Encoder:
    """Encodes batches of texts within one worker.

    Most words in a corpus are repeats. If the tokenizer splits on whitespace, each distinct word is
    encoded once and its token IDs are cached, which gives the same output several times faster.
    """

    def __init__(
        self, file: TokenizerFile, memo_bytes: int = _WORD_CACHE_BYTES
    ) -> None:
        self._file, self._memo_bytes = file, memo_bytes
        if file.is_sentencepiece:
            self._library = sentencepiece.SentencePieceProcessor(
                model_proto=file.content
            )
        else:
            self._library = _load_json(file.content)
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int64)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text."""
        if not self._file.splits_at_spaces:
            return self._encode_whole(texts)[1]
        words = Words.of(texts)
        return reduce_segments(
            np.add, self._remember(words.vocabulary)[1][words.codes], words.offsets
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        if not self._file.splits_at_spaces:
            return self._encode_whole(texts)
        words = Words.of(texts)
        starts, lengths = (
            values[words.codes] for values in self._remember(words.vocabulary)
        )
        return self._ids[concat_ranges(starts, lengths)], reduce_segments(
            np.add, lengths, words.offsets
        )

    def _encode_whole(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if self._file.is_sentencepiece:
            ids = self._library.encode(texts.to_pylist(), num_threads=1)
        else:
            encodings = self._library.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain(*ids), np.uint32), np.fromiter(map(len, ids), np.int64)

    def _remember(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode and cache new words; return each distinct word's cache offset and token count."""
        if self._words.nbytes > self._memo_bytes:
            # Keep the older half, since words seen first tend to be the most frequent.
            n_retained = len(self._words) // 2
            self._words, self._lengths = (
                self._words[:n_retained],
                self._lengths[:n_retained],
            )
            self._ids = self._ids[: self._lengths.sum()]
        # Building the hash table from the batch's few words is cheaper than from the whole cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, lengths = [self._ids], [self._lengths]
        for chunk in batched(new_words.to_pylist(), 256):
            encoding = self._library.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(chunk))
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        return (
            lengths_to_offsets(self._lengths)[cache_indices],
            self._lengths[cache_indices],
        )


def make_encoder_provider(
    spark: SparkSession, file: TokenizerFile
) -> Callable[[], Encoder]:
    """Return a getter for a per-worker encoder whose word cache is reused across tasks.

    Python workers cache broadcast values between tasks, so an empty broadcast list can hold the
    lazily created encoder.
    """
    encoder_cache = spark.sparkContext.broadcast([])

    def get_encoder() -> Encoder:
        if not encoder_cache.value:
            encoder_cache.value.append(Encoder(file))
        return encoder_cache.value[0]

    return get_encoder


def with_token_count(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``n_tokens`` by encoding each row's text. Null text is treated as empty."""
    get_encoder = make_encoder_provider(docs.sparkSession, tokenizer)

    def count_tokens(texts: pa.StringArray) -> list[np.ndarray]:
        return [get_encoder().count(texts)]

    return add_text_columns(
        docs, {"n_tokens": "bigint"}, lambda: count_tokens, max_bytes=ENCODE_BYTES
    )
