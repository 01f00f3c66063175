"""Helpers for converting Arrow text batches to NumPy byte and word arrays, and adding results as DataFrame columns."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tilestats.llm.arrays import (
    GOLDEN_RATIO_64,
    low_byte_masks,
    mix,
    sliding_uint64,
    counts_to_offsets,
    range_sums,
    concat_ranges,
)

SPACE = 0x20
SLICE_BYTES = 2 << 20
SLICE_ROWS = (1 << 16) - 1


def _make_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(b" " if is_separator(byte) else byte.lower() for byte in all_bytes)


# Byte translation tables that map word separators to spaces. All but the cased table also lowercase A-Z.
WHITESPACE_TABLE = _make_translation_table(bytes.isspace)
PUNCTUATION_TABLE = _make_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)
NON_LETTER_TABLE = _make_translation_table(
    lambda byte: byte.isascii() and not byte.isalpha()
)
CASED_WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_batch_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``limit`` bytes or list elements. An oversized row gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = counts_to_offsets(pc.fill_null(length_fn(values), 0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def to_arrow_arrays(columns: Sequence, fields: Sequence[pa.Field]) -> list[pa.Array]:
    """Convert NumPy arrays, lists or Arrow arrays to Arrow arrays with the types of ``fields``."""
    return [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    *inputs: str | Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``inputs`` in an Arrow UDF.

    ``limit`` caps the size of each slice of the first input. Only the input columns are sent to Python workers.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_batch_slices(columns[0], limit):
                results = compute(*(column[row_slice] for column in columns))
                yield pa.StructArray.from_arrays(
                    to_arrow_arrays(results, arrow_fields), fields=arrow_fields
                )

    # Mark the UDF as nondeterministic so that the optimizer does not duplicate it in every filter on its result.
    compute_udf = F.arrow_udf(apply, result_type).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    computed_df = df.withColumn(result_col, compute_udf(F.struct(*inputs)))
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def normalise_unicode(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace non-ASCII punctuation, symbols and whitespace with ASCII spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )


def normalised_bytes(
    texts: pa.Array, translation_table: bytes, padding: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`text_bytes`, but append ``padding`` spaces to each text and apply ``translation_table``."""
    spaces, separator = (
        pa.scalar(value, pa.large_binary()) for value in (b" " * padding, b"")
    )
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), spaces, separator, null_handling="replace"
    )
    data, offsets = text_bytes(padded)
    return (
        np.frombuffer(bytearray(data).translate(translation_table), np.uint8),
        offsets,
    )


class Words(NamedTuple):
    """A batch of tokenised texts. The words of text ``i`` have indices in ``[offsets[i], offsets[i + 1])``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenise texts by applying ``translation_table`` and splitting on spaces."""
    data, offsets = normalised_bytes(texts, translation_table)
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )


def word_strings(words: Words) -> pa.Array:
    """Return the words as an Arrow binary array."""
    return binary_array(
        words.data[words.data != SPACE], counts_to_offsets(words.lengths)
    )


def word_hashes(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
    chunks = sliding_uint64(words.data)
    hashes = mix(chunks[words.starts] & low_byte_masks(words.lengths))
    hashes += words.lengths.view(np.uint64) * GOLDEN_RATIO_64
    long_words = np.flatnonzero(words.lengths > 8)
    counts = (words.lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, counts)
    offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    tails = chunks[words.starts[word_idx] + offsets] & low_byte_masks(
        words.lengths[word_idx] - offsets
    )
    hashes[long_words] += range_sums(
        mix(tails + offsets.view(np.uint64) * GOLDEN_RATIO_64),
        counts_to_offsets(counts),
    )
    return hashes
