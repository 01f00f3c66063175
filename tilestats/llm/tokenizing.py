"""Apply pretrained tokenizers to Arrow batches of text.

Words repeat heavily in a corpus, so texts are split at boundaries that no token can span, each distinct word is
encoded once, and the result is cached per worker. The token ids match those from encoding the whole text directly.
"""

import os
import posixpath
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tilestats.filesystem import Folder
from tilestats.llm.arrays import counts_to_offsets
from tilestats.llm.texts import (
    SPACE,
    Words,
    binary_array,
    iter_batch_slices,
    text_bytes,
    word_hashes,
)

CACHE_BYTES = 48 << 20

_CACHE_SLOT_BITS = 23
_BYTES_PER_CALL = 1 << 13
_SENTENCEPIECE_SPACE = "▁"

_IS_ALPHANUMERIC = np.array([bytes([value]).isalnum() for value in range(256)])
_IS_ASCII_NON_ALPHANUMERIC = ~_IS_ALPHANUMERIC & (np.arange(256) < 0x80)
# In UTF-8, every whitespace character starts with a byte <= 0x20 or with one of these four lead bytes.
_IS_NON_SPACE_START = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def prepend_space(texts: pa.Array) -> pa.Array:
    """Return the bytes of each text prefixed with a space. Null and empty texts yield empty values."""
    data, offsets = text_bytes(texts)
    non_empty = np.diff(offsets) > 0
    return binary_array(
        np.insert(data, offsets[:-1][non_empty], SPACE),
        offsets + np.append(0, np.cumsum(non_empty)),
    )


def _pack_token_ids(encoded: list[list[int]], num_skipped: int = 0) -> pa.Array:
    """Pack each list of token ids as int32 bytes, dropping its first ``num_skipped`` ids."""
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    lengths = np.fromiter(map(len, encoded), np.int64)
    skipped_indices = counts_to_offsets(lengths)[:-1, None] + np.arange(num_skipped)
    return binary_array(
        np.delete(ids, skipped_indices.ravel()),
        counts_to_offsets(lengths - num_skipped),
    )


class _ByteLevelBackend:
    """Backend for byte-level tokenizers from the ``tokenizers`` library."""

    adds_space = False

    def __init__(self, file: bytes, match_special: bool):
        self._library = tokenizer = tokenizers.Tokenizer.from_buffer(file)
        pre_tokenizer = tokenizer.pre_tokenizer
        is_plain = (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and tokenizer.normalizer is None
        )
        if (
            not is_plain
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(
                "A tokenizer in JSON must be byte-level, split by the standard pattern and change no text"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not match_special
        added = tokenizer.get_added_tokens_decoder()
        self._matched = "|".join(
            re.escape(t.content)
            for t in added.values()
            if match_special or not t.special
        )

        # The vocabulary represents printable Latin-1 bytes as themselves and maps the rest to code points from U+0100.
        printable = [
            value for value in range(256) if chr(value).isprintable() and value != SPACE
        ]
        to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
        self.tokens = [
            (
                added[i].content.encode()
                if i in added
                else tokenizer.id_to_token(i).translate(to_byte).encode("latin-1")
            )
            for i in range(tokenizer.get_vocab_size())
        ]
        self._sizes = np.fromiter(map(len, self.tokens), np.int64)

    def borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-tokenizer boundaries: after an alphanumeric run and at the space before a word."""
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-1] = (data[:-1] == SPACE) & _IS_NON_SPACE_START.take(data[1:])
        is_boundary[offsets[offsets > 0] - 1] = False
        is_boundary[1:] |= _IS_ALPHANUMERIC.take(
            data[:-1]
        ) & _IS_ASCII_NON_ALPHANUMERIC.take(data[1:])
        if self._matched:
            has_added_token = pc.match_substring_regex(
                binary_array(data, offsets).view(pa.string()), self._matched
            )
            is_boundary &= ~np.repeat(
                has_added_token.to_numpy(zero_copy_only=False), np.diff(offsets)
            )
        return is_boundary

    def encode(self, words: list[str]) -> pa.Array:
        """Return packed token ids per word. Words that meet at a boundary are joined to reduce per-text overhead."""
        data, offsets = text_bytes(pa.array(words, pa.string()))
        can_join = self.borders(data, offsets[[0, -1]])[offsets[1:-1]] & (
            np.diff(offsets[1:]) > 1
        )
        chunks = (
            binary_array(data, np.delete(offsets, np.flatnonzero(can_join) + 1))
            .view(pa.string())
            .to_pylist()
        )
        packed = _pack_token_ids(
            [
                enc.ids
                for enc in self._library.encode_batch_fast(
                    chunks, add_special_tokens=False
                )
            ]
        )
        if not can_join.any():
            return packed
        ids = text_bytes(packed)[0].view(np.int32)
        return binary_array(
            ids, np.searchsorted(counts_to_offsets(self._sizes[ids]), offsets)
        )


class _SentencePieceBackend:
    """Backend for ``sentencepiece`` models with byte fallback."""

    # Probe text used to detect models that normalise their input.
    _PROBE = "A  \ufb01\xa0e\u0301\t\n "
    # Sentinel prepended to each word. It never merges with other bytes and absorbs any prefix space the model adds.
    _LEAD = "\0"

    def __init__(self, file: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=file
        )
        self.adds_space = processor.normalize("x") == f"{_SENTENCEPIECE_SPACE}x"
        self._lead_tokens = len(processor.encode(self._LEAD))
        self.tokens = [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(i)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for i, piece in enumerate(
                processor.id_to_piece(list(range(len(processor))))
            )
        ]
        probe_ids = np.frombuffer(self.encode([self._PROBE])[0].as_py(), np.int32)
        merges_sentinel = any(
            self._LEAD.encode() in token for token in self.tokens if len(token) > 1
        )
        if (
            merges_sentinel
            or b"".join(self.tokens[i] for i in probe_ids) != self._PROBE.encode()
        ):
            raise ValueError(
                "A sentencepiece model must fall back on bytes and change no text"
            )

        self._parted = np.tile(_IS_ASCII_NON_ALPHANUMERIC, (256, 1))
        for left, right in {
            pair for token in self.tokens for pair in zip(token, token[1:])
        }:
            self._parted[left, right] = False
        self._parted[_SENTENCEPIECE_SPACE.encode()[-1]] &= self._parted[SPACE]

    def borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points. No token can span a byte pair that is absent from the vocabulary."""
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._parted.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_boundary

    def encode(self, words: list[str]) -> pa.Array:
        encoded = self._library.encode(
            [self._LEAD + word for word in words], num_threads=1
        )
        return _pack_token_ids(encoded, self._lead_tokens)


class _ByteStringBuffer:
    """Growable buffer of byte strings. Appends in place, since each batch adds few entries to a large cache."""

    def __init__(self):
        self._data = np.zeros(1, np.uint8)
        self._offsets = np.zeros(2, np.int32)
        self.count = 1
        self.size = 0

    def extend(self, strings: pa.Array) -> None:
        def write_at(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
            end = start + len(values)
            buffer = buffer if end <= len(buffer) else np.pad(buffer, (0, end))
            buffer[start:end] = values
            return buffer

        data, offsets = text_bytes(strings)
        self._data = write_at(self._data, self.size, data)
        self._offsets = write_at(self._offsets, self.count, self.size + offsets)
        self.count, self.size = self.count + len(strings), self.size + len(data)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)


class _CachingEncoder:
    """Encoder that caches token ids per word. The cache is cleared once it exceeds ``CACHE_BYTES``.

    Each hash slot points to one cached word, which is checked on lookup, so a collision only causes a cache miss.
    """

    def __init__(self, backend: _ByteLevelBackend | _SentencePieceBackend):
        self._model = backend
        self.adds_space = backend.adds_space
        self.token_bytes = pa.array(backend.tokens, pa.binary())
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = _ByteStringBuffer(), _ByteStringBuffer()
        self._entry_at = np.zeros(1 << _CACHE_SLOT_BITS, np.int32)

    def _remember(self, words: pa.Array) -> None:
        for batch in (
            words[rows] for rows in iter_batch_slices(words, _BYTES_PER_CALL)
        ):
            texts = [
                word.decode(errors="replace")
                for word in batch.to_numpy(zero_copy_only=False)
            ]
            self._ids.extend(self._model.encode(texts))
            self._words.extend(batch)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.size + self._ids.size > CACHE_BYTES:
            self._forget()
        data, offsets = text_bytes(words)
        slots = word_hashes(
            Words(data, offsets[:-1], np.diff(offsets), offsets)
        ) >> np.uint64(64 - _CACHE_SLOT_BITS)
        entries = self._entry_at[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        entries[misses] = self._words.count + np.arange(len(misses))
        self._remember(words.take(misses))
        self._entry_at[slots[misses]] = entries[misses]
        return self._ids.take(entries)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text. Nulls yield no tokens."""
        data, offsets = text_bytes(prepend_space(texts) if self.adds_space else texts)
        is_boundary = np.append(self._model.borders(data, offsets), True)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = binary_array(data, starts).dictionary_encode()
        id_bytes, id_offsets = text_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(starts, offsets)] // 4,
        )


class Tokenizer(NamedTuple):
    """Handle to a tokenizer file broadcast by :func:`read_tokenizer`."""

    shared: Broadcast
    is_json: bool
    match_special: bool

    def load(self) -> _CachingEncoder:
        """Return this process's encoder. It is stored on the broadcast value so later tasks reuse its cache."""
        state = self.shared.value
        if "encoder" not in state:
            # Disable tokenizer parallelism by default because each task has a single core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            file = state["file"]
            state["encoder"] = _CachingEncoder(
                _ByteLevelBackend(file, self.match_special)
                if self.is_json
                else _SentencePieceBackend(file)
            )
        return state["encoder"]


def read_tokenizer(
    spark: SparkSession, path: str, match_special: bool = False
) -> Tokenizer:
    """Read a tokenizer from any file system the session supports and broadcast it, so executors need no file access.

    A ``.json`` file is loaded as a byte-level ``tokenizers`` vocabulary, and anything else as a ``sentencepiece``
    model. No special tokens are added. Special token strings in the input are treated as plain text, unless
    ``match_special`` is set, in which case ``tokenizers`` maps them to their ids. Invalid UTF-8 is encoded as U+FFFD.
    """
    folder, name = posixpath.split(path)
    broadcast = spark.sparkContext.broadcast(
        {"file": Folder(spark, folder or ".").read_bytes(name)}
    )
    return Tokenizer(broadcast, name.endswith(".json"), match_special)
