"""Parallel reader for GeoJSON FeatureCollections, including files that consist of a single line.

A task that starts in the middle of a file knows neither whether it is inside a string nor its nesting depth. It can
scan its bytes speculatively for both cases, which is enough to resolve the state of every task (Ge et al., 2019):

1. The file is stored in *chunks*, each with its quote count and its depth delta under both assumptions. A prefix sum
   over these statistics gives the actual parser state at the start of each chunk.
2. Each chunk locates its *delimiters*: the brackets of the top-level members, and the commas directly inside them. The
   text outside those brackets is the *skeleton*, such as ``{"bbox":[],"features":[]}``. It identifies the delimiters
   that enclose the features.
3. Each chunk extracts the features between its delimiters. A feature that spans several chunks is reassembled by id.

All files go through these steps together, so a directory takes no more Spark jobs than a single file.
"""

import json
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tilestats.sources.geojson import parse_features
from tilestats.workspace import Store, materialize, scratch, spread

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 << 20
MAX_SKELETON_BYTES = 64 << 20

# A chunk is identified by its file, the byte offset of its input split, and its index within that split.
ChunkKey = tuple[str, int, int]

_CHUNK_KEY_FIELDS = "file string, split long, part long"
_CHUNK_SCHEMA = f"{_CHUNK_KEY_FIELDS}, file_size long, size long, quotes long, rise array<long>, content binary"
_CHUNK_WRITE_OPTIONS = {
    "parquet.block.size": str(CHUNK_BYTES),
    "parquet.page.size.row.check.min": "1",
}
_SKELETON_SCHEMA = f"{_CHUNK_KEY_FIELDS}, borders long, brackets array<long>, hollow array<long>, outline binary"
_FEATURE_PART_SCHEMA = f"feature_id long, {_CHUNK_KEY_FIELDS}, text binary"
_BYTE_ORDER_MARK_BYTES = 3

_DEPTH_DELTA = np.array(
    [(value in b"[{") - (value in b"]}") for value in range(256)], np.int8
)
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'[]{},"'))


def _find_structural_chars(
    content: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the position, depth delta and preceding quote parity of each bracket and comma, plus the quote count."""
    data = np.frombuffer(
        content.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    positions = np.flatnonzero(_IS_STRUCTURAL_CHAR.take(data))
    chars = data[positions]
    is_quote = chars == ord('"')
    return (
        positions[~is_quote],
        _DEPTH_DELTA.take(chars[~is_quote]),
        np.cumsum(is_quote)[~is_quote] & 1,
        int(is_quote.sum()),
    )


def _concat_fragments(
    fragments: Iterator[bytes], at_file_start: bool, limit: int
) -> Iterator[bytes]:
    """Concatenate fragments into chunks of about ``limit`` bytes, restoring the braces they were split on."""
    content = bytearray(next(fragments) if at_file_start else b"")
    for fragment in fragments:
        if len(content) >= limit:
            yield bytes(content)
            content.clear()
        content += b"{" + fragment
    yield bytes(content)


def _build_chunks(fragments: DataFrame) -> DataFrame:
    """Group file contents into chunks. ``rise`` holds the depth deltas for starting outside and inside a string."""
    limit = CHUNK_BYTES

    def build_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch))
        )
        for (file, file_size, split), split_rows in groupby(
            rows, key=itemgetter(0, 1, 2)
        ):
            for part, content in enumerate(
                _concat_fragments(map(itemgetter(3), split_rows), split == 0, limit)
            ):
                _, deltas, parity, quote_count = _find_structural_chars(content)
                net_deltas = [
                    int(deltas[parity == in_string].sum()) for in_string in (0, 1)
                ]
                values = (
                    file,
                    split,
                    part,
                    file_size,
                    len(content),
                    quote_count,
                    net_deltas,
                    content,
                )
                yield pa.record_batch([[value] for value in values], list("abcdefgh"))

    metadata_columns = (
        f"_metadata.{name}" for name in ("file_path", "file_size", "file_block_start")
    )
    return fragments.selectExpr(*metadata_columns, "binary(value)").mapInArrow(
        build_chunk_batches, _CHUNK_SCHEMA
    )


def _collect_by_file(chunks: DataFrame) -> dict[str, list[Row]]:
    return {
        file: list(rows)
        for file, rows in groupby(sorted(chunks.collect()), key=itemgetter("file"))
    }


def _starting_states(
    chunks: DataFrame, n_files: int
) -> dict[ChunkKey, tuple[int, int]]:
    """Return each chunk's initial ``(in_string, depth)`` state. Only chunk statistics are collected to the driver."""
    states = {}
    chunks_by_file = _collect_by_file(chunks.drop("content"))
    if len(chunks_by_file) < max(n_files, 1):
        raise ValueError("a file is empty, or there is none")
    for file, file_chunks in chunks_by_file.items():
        in_string = 0
        depth = 0
        unread_bytes = file_chunks[0].file_size
        for chunk in file_chunks:
            states[chunk[:3]] = in_string, depth
            in_string, depth, unread_bytes = (
                (in_string + chunk.quotes) % 2,
                depth + chunk.rise[in_string],
                unread_bytes - chunk.size,
            )
        if (
            in_string
            or depth
            or not (file.endswith(".gz") or unread_bytes in (0, _BYTE_ORDER_MARK_BYTES))
        ):
            raise ValueError(
                f"{file} is cut off, or its brackets and quotes do not pair up"
            )
    return states


def _find_delimiters(
    batches: Iterator[pa.RecordBatch], states: Mapping
) -> Iterator[tuple[ChunkKey, bytes, list, list]]:
    """Yield each chunk with its delimiter positions and depth deltas: 1 opens a member, -1 closes it, 0 is a comma."""
    for chunk in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        chunk_key = chunk["file"], chunk["split"], chunk["part"]
        (in_string, depth), (positions, deltas, parity, _) = states[
            chunk_key
        ], _find_structural_chars(chunk["content"])
        positions = positions[parity == in_string]
        deltas = deltas[parity == in_string]
        is_delimiter = depth + np.cumsum(deltas) + (deltas < 0) == 2
        yield chunk_key, chunk["content"], positions[is_delimiter].tolist(), deltas[
            is_delimiter
        ].tolist()


def _extract_skeletons(chunks: DataFrame, states: Mapping) -> DataFrame:
    """Return each chunk's delimiter count (``borders``), bracket indices (``brackets``) and skeleton (``outline``).

    ``hollow`` lists the brackets followed only by whitespace up to the next delimiter. Chunks begin with a brace, so an
    empty array is never split across chunks.
    """

    def build_skeleton_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_key, content, positions, deltas in _find_delimiters(batches, states):
            brackets = [i for i, delta in enumerate(deltas) if delta]
            candidates = (i for i in brackets if i + 1 < len(deltas))
            empty_brackets = [
                i
                for i in candidates
                if not content[positions[i] + 1 : positions[i + 1]].strip(b" \t\r\n")
            ]
            offsets = [
                0,
                *(positions[i] + (deltas[i] > 0) for i in brackets),
                len(content),
            ]
            outer_ranges = list(zip(offsets, offsets[1:]))[
                states[chunk_key][1] > 1 :: 2
            ]
            skeleton = re.sub(
                rb"[ \t\r\n]+",
                b" ",
                b"".join(content[start:end] for start, end in outer_ranges),
            )
            index_arrays = (
                pa.array([indices], pa.list_(pa.int64()))
                for indices in (brackets, empty_brackets)
            )
            yield pa.record_batch(
                [
                    *([key] for key in chunk_key),
                    [len(deltas)],
                    *index_arrays,
                    [skeleton],
                ],
                list("abcdefg"),
            )

    return chunks.mapInArrow(build_skeleton_batches, _SKELETON_SCHEMA)


def _compute_file_feature_offsets(
    skeletons: Sequence[Row],
) -> tuple[dict[ChunkKey, int], int]:
    """Return each chunk's starting feature index (out of range in other members) and the file's feature count."""
    delimiter_count, chunk_offsets, brackets, empty_brackets = 0, {}, [], set()
    for row in skeletons:
        chunk_offsets[row[:3]] = delimiter_count
        brackets += [delimiter_count + i for i in row.brackets]
        empty_brackets |= {delimiter_count + i for i in row.hollow}
        delimiter_count += row.borders

    members = json.loads(
        b"".join(row.outline for row in skeletons).decode(), object_pairs_hook=tuple
    )
    if not isinstance(members, tuple) or dict(members).get("features") != []:
        raise ValueError("it is no object with an array of features")
    nested_names = (name for name, value in members if isinstance(value, (list, tuple)))
    opening, closing = dict(zip(nested_names, zip(brackets[::2], brackets[1::2])))[
        "features"
    ]
    is_empty = closing == opening + 1 and opening in empty_brackets
    return {key: offset - opening - 1 for key, offset in chunk_offsets.items()}, (
        0 if is_empty else closing - opening
    )


def _assign_feature_ids(skeletons: DataFrame) -> dict[ChunkKey, tuple[int, range]]:
    """Map each chunk to the id of the feature it starts in and the feature id range of its file."""
    if (
        skeletons.selectExpr("sum(length(outline))").first()[0] or 0
    ) > MAX_SKELETON_BYTES:
        raise ValueError(
            f"it has more than {MAX_SKELETON_BYTES} bytes outside its arrays and objects"
        )
    ids_by_chunk, ids = {}, range(0)
    for file, file_skeletons in _collect_by_file(skeletons).items():
        try:
            offsets, count = _compute_file_feature_offsets(file_skeletons)
        except ValueError as error:
            raise ValueError(f"in {file}, {error}") from error
        ids = range(ids.stop, ids.stop + count)
        ids_by_chunk |= {
            chunk_key: (ids.start + offset, ids)
            for chunk_key, offset in offsets.items()
        }
    return ids_by_chunk


def _extract_feature_texts(fragments: DataFrame, store: Store) -> DataFrame:
    chunks = store(_build_chunks(fragments), _CHUNK_WRITE_OPTIONS)
    states = _starting_states(chunks, len(fragments.inputFiles()))
    ids_by_chunk = _assign_feature_ids(store(_extract_skeletons(chunks, states)))

    def split_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_key, content, positions, _ in _find_delimiters(batches, states):
            first_id, ids = ids_by_chunk[chunk_key]
            segments = enumerate(
                zip([-1, *positions], [*positions, len(content)]), first_id
            )
            if parts := [
                (feature_id, *chunk_key, content[start + 1 : end])
                for feature_id, (start, end) in segments
                if feature_id in ids
            ]:
                yield pa.record_batch(list(map(list, zip(*parts))), list("abcde"))

    concat_expr = "array_join(sort_array(collect_list(struct(split, part, string(text) AS text))).text, '') AS geojson"
    return (
        spread(chunks.mapInArrow(split_features, _FEATURE_PART_SCHEMA), "feature_id")
        .groupBy("feature_id")
        .agg(F.expr(concat_expr))
    )


def scan_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file's features with :func:`parse_features`, assigning a zero-based ``feature_id`` in file order.

    ``path`` may also be a directory or a glob, in which case ids continue across files in path order. A ``.gz`` file
    is decompressed by a single task, chunk by chunk, and then parsed in parallel like any other.

    Only invalid features retain their ``geojson``. A task holds a few megabytes at a time, or one feature if that is
    larger. Raises ``ValueError`` if a file is truncated, is not a collection, or has a feature that is not a JSON
    object. The collection's other members are only checked for balanced brackets and quotes.
    """
    fragments = spark.read.text(path, lineSep="{", recursiveFileLookup=True)
    try:
        with scratch(spark) as store:
            texts = _extract_feature_texts(fragments, store).withColumn(
                "geojson", F.try_validate_utf8("geojson")
            )
            geojson_if_invalid = F.expr("IF(status = 'ok', NULL, geojson)")
            features = materialize(
                parse_features(texts).withColumn("geojson", geojson_if_invalid)
            )
        if (
            malformed_id := features.filter("status = 'bad_json'")
            .agg(F.min("feature_id"))
            .first()[0]
        ) is not None:
            raise ValueError(f"feature {malformed_id} is no JSON object in UTF-8")
    except ValueError as error:
        raise ValueError(
            f"Cannot read {path} as a FeatureCollection: {error}"
        ) from error
    return features
