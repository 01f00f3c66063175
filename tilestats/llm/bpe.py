"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Each text is pre-tokenized with a regex, and each piece starts as single-byte tokens. A segment tree over the byte
positions holds the rank of the pair starting at each position, so its root is the leftmost pair with the lowest rank.
Merging that pair updates three leaves in logarithmic time each, so a piece of ``n`` bytes costs ``O(n log n)`` in the
worst case.

No shuffle is needed. Each task deduplicates the pieces in a slice of texts and encodes each distinct piece once.
"""

import base64
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from tilestats.llm.arrays import counts_to_offsets, range_sums, concat_ranges
from tilestats.llm.texts import (
    binary_array,
    list_array,
    text_bytes,
    with_computed_columns,
)

# Contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 1 << 20

# Code points of the letters and numbers added after Unicode 16.0. tiktoken 0.14 splits them as symbols.
NEWER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

_NEWER_CHARS_PATTERN = regex.sub(
    r"\s*(\w+)",
    lambda match: chr(int(match[1], 16)),
    f"[{NEWER_LETTERS}{NEWER_NUMBERS}]",
)
_NO_MERGE = MAX_TOKENS
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_BATCH_WIDTHS = (4, 8, 16, 32, 64, 128)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file, with one Base64 token and its rank per line, from any file system the session can access.

    The file is read on the driver, so executors do not need access to it.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).open(hadoop_path)
    try:
        lines = bytes(stream.readAllBytes()).splitlines()
    finally:
        stream.close()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class _MergeTables(NamedTuple):
    """Vocabulary lookup tables. ``merged`` has one rank per mergeable pair, plus a final sentinel for all others."""

    tokens: pd.Index
    ranks: np.ndarray
    of_byte: np.ndarray
    pairs: pd.Index
    merged: np.ndarray


def _check_vocabulary(ranks: dict[bytes, int]) -> None:
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank < MAX_TOKENS for rank in ranks.values()
    ):
        raise ValueError(
            f"Ranks must be different from each other and lie between 0 and {MAX_TOKENS - 1}"
        )


def _build_merge_tables(ranks: dict[bytes, int]) -> _MergeTables:
    rank_by_pair = {
        ranks[token[:split]] * MAX_TOKENS + ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return _MergeTables(
        pd.Index(list(ranks), dtype=object),
        np.array(list(ranks.values())),
        np.array([ranks[bytes([value])] for value in range(256)]),
        pd.Index(list(rank_by_pair), dtype=np.int64),
        np.array([*rank_by_pair.values(), _NO_MERGE]),
    )


def _pair_ranks(
    merges: _MergeTables, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Look up the merge rank of each token pair. The id -1 marks an empty position and never merges."""
    keys = np.where(right < 0, -1, left.astype(np.int64) * MAX_TOKENS + right)
    return merges.merged[merges.pairs.get_indexer(keys.ravel())].reshape(keys.shape)


def _merge_long(merges: _MergeTables, initial_ids: np.ndarray) -> list[int]:
    """Apply BPE merges to one piece. Return each token's id at its first byte position, and -1 elsewhere."""
    size = len(initial_ids)
    width = 1 << len(initial_ids).bit_length()
    leaves = np.full(width, _NO_MERGE << _POSITION_BITS)
    leaves[: size - 1] = _pair_ranks(
        merges, initial_ids[:-1], initial_ids[1:]
    ) << _POSITION_BITS | np.arange(size - 1)
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, np.minimum(levels[0][0::2], levels[0][1::2]))
    tree = [0, *np.concatenate(levels).tolist()]
    ids = [*initial_ids.tolist(), -1]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def update_tree(position: int) -> None:
        left = ids[position]
        right = ids[next_pos[position]]
        pair = left * MAX_TOKENS + right
        can_merge = min(left, right) >= 0 and pair in merges.pairs
        rank = (
            int(merges.merged[merges.pairs.get_loc(pair)]) if can_merge else _NO_MERGE
        )
        node = width + position
        min_key = rank << _POSITION_BITS | position
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node >> 1, min(min_key, tree[node ^ 1])

    while tree[1] >> _POSITION_BITS != _NO_MERGE:
        position = tree[1] & _POSITION_MASK
        right_pos = next_pos[position]
        ids[position], ids[right_pos] = tree[1] >> _POSITION_BITS, -1
        next_pos[position], prev_pos[next_pos[right_pos]] = (
            next_pos[right_pos],
            position,
        )
        for changed_pos in (right_pos, position, max(prev_pos[position], 0)):
            update_tree(changed_pos)
    return ids[:size]


def _merge_short(merges: _MergeTables, initial_ids: np.ndarray) -> np.ndarray:
    """Vectorized :func:`_merge_long`. Each row of ``initial_ids`` is one piece, padded with -1 to a power of two.

    Each piece occupies ``2 * width`` entries of every flat array, so one base offset addresses both its segment tree
    and its linked list.
    """
    num_pieces, width = initial_ids.shape
    bits = width.bit_length()
    positions = np.arange(2 * width, dtype=np.int16)
    ids, tree = np.full((2, num_pieces, 2 * width), -1, np.int32)
    ids[:, :width] = initial_ids
    tree[:, width:] = (
        _pair_ranks(merges, initial_ids, ids[:, 1 : width + 1]) << bits
        | positions[:width]
    )
    for level in (width >> step for step in range(1, bits)):
        children = tree[:, 2 * level : 4 * level]
        tree[:, level : 2 * level] = np.minimum(children[:, 0::2], children[:, 1::2])
    ids, tree, next_pos, prev_pos = (
        ids.ravel(),
        tree.ravel(),
        np.tile(positions + 1, num_pieces),
        np.tile(positions - 1, num_pieces),
    )

    def update_tree(
        base: np.ndarray, position: np.ndarray, rank: np.ndarray | int
    ) -> None:
        node = width + position
        min_key = (rank << bits | position).astype(np.int32)
        tree[base + node] = min_key
        for _ in range(1, bits):
            min_key = np.minimum(min_key, tree[base + (node ^ 1)])
            node >>= 1
            tree[base + node] = min_key

    base = np.arange(num_pieces) * 2 * width
    while len(base := base[tree[base + 1] >> bits != _NO_MERGE]):
        token, position = np.divmod(tree[base + 1].astype(np.int64), 1 << bits)
        right_pos = next_pos[base + position].astype(np.int64)
        successor = next_pos[base + right_pos]
        ids[base + position], ids[base + right_pos] = token, -1
        next_pos[base + position], prev_pos[base + successor] = successor, position
        update_tree(base, right_pos, _NO_MERGE)
        update_tree(base, position, _pair_ranks(merges, token, ids[base + successor]))
        non_first = np.flatnonzero(position)
        predecessor = prev_pos[base[non_first] + position[non_first]].astype(np.int64)
        update_tree(
            base[non_first],
            predecessor,
            _pair_ranks(merges, ids[base[non_first] + predecessor], token[non_first]),
        )
    return ids.reshape(num_pieces, 2 * width)[:, :width]


def _encode_pieces(merges: _MergeTables, pieces: pa.Array) -> pa.Array:
    """Encode each piece as a list of token ids. Pieces already in the vocabulary skip merging."""
    data, offsets = text_bytes(pieces)
    starts, lengths = offsets[:-1], np.diff(offsets)
    ids = np.full(len(data), -1, np.int32)
    vocab_indices = merges.tokens.get_indexer(
        pieces.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    pending = vocab_indices < 0
    ids[starts[~pending]] = merges.ranks[vocab_indices[~pending]]
    for width in _BATCH_WIDTHS:
        selected = np.flatnonzero(pending & (lengths <= width))
        pending[selected] = False
        positions = concat_ranges(starts[selected], lengths[selected])
        valid_mask = np.arange(width) < lengths[selected, None]
        padded = np.full(valid_mask.shape, -1, np.int32)
        padded[valid_mask] = merges.of_byte[data[positions]]
        ids[positions] = _merge_short(merges, padded)[valid_mask]
    for start, end in zip(starts[pending], offsets[1:][pending]):
        ids[start:end] = _merge_long(merges, merges.of_byte[data[start:end]])
    is_token_start = ids >= 0
    return list_array(
        ids[is_token_start], counts_to_offsets(range_sums(is_token_start, offsets))
    )


def _pretokenize(pattern: str, texts: pa.Array) -> pa.Array:
    """Split each text into pieces, temporarily masking post-Unicode 16.0 characters so they match as symbols."""
    compiled = regex.compile(pattern)
    texts = pc.fill_null(texts, "")

    def split_masked(text: str) -> list[str]:
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(
                regex.sub(_NEWER_CHARS_PATTERN, "\ufffd", text)
            )
        ]

    rows = zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, _NEWER_CHARS_PATTERN).to_pylist(),
    )
    pieces = [
        split_masked(text) if has_newer_chars else compiled.findall(text)
        for text, has_newer_chars in rows
    ]
    return pa.array(pieces, pa.list_(pa.string()))


def _encode_texts(merges: _MergeTables, pattern: str, texts: pa.Array) -> pa.Array:
    pieces = _pretokenize(pattern, texts)
    dict_array = pieces.values.dictionary_encode()
    encoded = _encode_pieces(merges, dict_array.dictionary).take(dict_array.indices)
    return list_array(
        encoded.values, encoded.offsets.to_numpy()[pieces.offsets.to_numpy()]
    )


def _make_encoder(
    spark: SparkSession, ranks: dict[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.Array]:
    _check_vocabulary(ranks)
    if regex.compile(pattern).groups or regex.match(pattern, ""):
        raise ValueError(
            "The split pattern must have no capturing groups and must not match the empty string"
        )
    tables = spark.sparkContext.broadcast(tuple(_build_merge_tables(ranks)))
    return lambda texts: _encode_texts(_MergeTables(*tables.value), pattern, texts)


def _make_decoder(
    spark: SparkSession, ranks: dict[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    _check_vocabulary(ranks)
    token_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_id) + 1
    vocab = spark.sparkContext.broadcast(
        pa.array(map(token_by_id.get, range(unknown_id + 1)), pa.binary())
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), unknown_id).to_numpy()
        offsets = counts_to_offsets(
            pc.fill_null(id_lists.value_lengths(), 0).to_numpy()
        )
        tokens = vocab.value.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, byte_offsets = text_bytes(tokens)
        all_known = (
            range_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets) == 0
        )
        return pc.if_else(
            pc.and_(id_lists.is_valid(), all_known),
            binary_array(data, byte_offsets[offsets]),
            None,
        )

    return decode_batch


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the whole ``text``. Null and empty texts produce no tokens.

    Special-token strings are treated as ordinary text. Rank ties go to the leftmost pair. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. The vocabulary is broadcast and may
    have up to ``MAX_TOKENS`` entries. ``pattern`` must have no capturing groups and must not match the empty string.
    """
    encoder = _make_encoder(docs.sparkSession, ranks, pattern)
    return with_computed_columns(
        docs, "token_ids array<int>", lambda texts: [encoder(texts)], "text"
    )


def decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``token_ids``, or null if the list is null or contains an unknown id.

    The result is binary because a truncated list may end in the middle of a multi-byte character.
    """
    decoder = _make_decoder(docs.sparkSession, ranks)
    return with_computed_columns(
        docs, "decoded binary", lambda id_lists: [decoder(id_lists)], "token_ids"
    )


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    encoder = _make_encoder(docs.sparkSession, ranks, pattern)
    decoder = _make_decoder(docs.sparkSession, ranks)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, decoder(ids)]

    return with_computed_columns(
        docs, "token_ids array<int>, decoded binary", encode_and_decode, "text"
    )
