"""Flat array representations of text batches, for vectorized NumPy operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.tables import with_struct_fields
from demandcast.llm.text import text_or_empty
from demandcast.sources.tables import Schema, to_ddl

BatchFunction = Callable[[pa.StringArray], Sequence]

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096


def slices(
    texts: pa.StringArray, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.StringArray]:
    """Split ``texts`` into slices to bound task memory. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def add_text_columns(
    docs: DataFrame,
    schema: Schema,
    make_batch_fn: Callable[[], BatchFunction],
    max_rows: int = SLICE_ROWS,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed from each row's text. Null text is treated as empty.

    ``make_batch_fn`` runs once per task and returns a function that maps a slice of texts to one
    array per column. Only the text is sent to Python workers, and no shuffle is needed.
    """
    field_names = list(schema)

    @F.arrow_udf(to_ddl(schema))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            for text_slice in slices(texts.cast(pa.string()), max_bytes, max_rows):
                yield pa.StructArray.from_arrays(
                    list(batch_fn(text_slice)), field_names
                )

    return with_struct_fields(docs, compute_columns(text_or_empty()), schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` along the first axis; empty segments yield 0."""
    non_empty = np.diff(offsets) > 0
    result = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``strings``, and each string's byte offset."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``utf8_bytes``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def code_points(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the code points in ``strings``, and each string's offset into it."""
    utf32_bytes = str(utf8_bytes(strings)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a one-character string, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def hash_strings(
    strings: pa.StringArray, prefix_lengths: Sequence[int] = ()
) -> np.ndarray:
    """Return one row of 64-bit hashes per string: the full string, then each byte prefix."""
    data, offsets = utf8_bytes(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    positions = concat_ranges(np.ones_like(starts), lengths).astype(np.uint64)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(positions << 8 | data))]
    )
    stops = [
        offsets[1:],
        *(starts + np.minimum(lengths, prefix_len) for prefix_len in prefix_lengths),
    ]
    return mix64(
        np.stack([prefix_sums[stop] - prefix_sums[starts] for stop in stops], axis=1)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Per-word work runs once per ``vocabulary`` entry."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Words:
        """Build a batch by splitting ``texts`` on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty].astype(np.intp),
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.offsets)

    def neighbours(self, values: np.ndarray, shift: int, fill_value: int) -> np.ndarray:
        """Return the value ``shift`` words ahead of each word, or ``fill_value`` outside its text."""
        if shift == 0:
            return values
        shifted = np.roll(values, -shift)
        pad_lengths = np.minimum(self.counts, abs(shift))
        shifted[
            concat_ranges(
                self.offsets[1:] - pad_lengths if shift > 0 else self.offsets[:-1],
                pad_lengths,
            )
        ] = fill_value
        return shifted


def normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(
        pc.utf8_trim(words, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…")
    )


class WordShapeEncoder:
    """Encodes words as word shapes: ``A`` for uppercase, ``a`` for other letters, ``9`` for digits.

    ASCII punctuation is preserved, and any other character maps to ``~``.
    """

    def __init__(self) -> None:
        characters = all_characters()
        self._table = np.full(len(characters), ord("~"), np.uint8)
        self._table[33:127] = np.arange(33, 127)
        self._table[np.strings.isalpha(characters)] = ord("a")
        self._table[np.strings.isupper(characters)] = ord("A")
        self._table[np.strings.isdecimal(characters)] = ord("9")

    def __call__(self, words: pa.StringArray) -> tuple[list[str], np.ndarray]:
        """Return the distinct shapes and each word's index into them."""
        char_codes, offsets = code_points(words)
        shapes = from_utf8_bytes(self._table[char_codes], offsets).dictionary_encode()
        return shapes.dictionary.to_pylist(), shapes.indices.to_numpy().astype(np.intp)
