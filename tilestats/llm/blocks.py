"""Block storage for multi-pass operators: a corpus is materialized once, in blocks of a few megabytes.

Each pass processes whole blocks, so corpus-level statistics can be keyed by block instead of being joined to every
word. :mod:`tilestats.llm.exchange` aggregates these statistics.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilestats.llm.texts import (
    SLICE_ROWS,
    iter_batch_slices,
    text_bytes,
    to_arrow_arrays,
)
from tilestats.workspace import Store

BLOCK_BYTES = 3 << 20
TASK_BYTES = 64 << 20
ROW_BITS = SLICE_ROWS.bit_length()

_BLOCKS_PER_TASK = 1 << 20
# Blocks are already compressed, and small row groups keep a reader from loading many at once.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": "1048576",
    "parquet.page.size.row.check.min": "1",
}


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to the Arrow schema that tasks must return."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def as_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table with the types of ``schema`` from arrays given in field order."""
    return pa.Table.from_arrays(to_arrow_arrays(columns, list(schema)), schema=schema)


def grouped(df: DataFrame, key: str, size: int) -> GroupedData:
    """Group by ``key``, repartitioning first if the average shuffle partition would exceed ``TASK_BYTES``.

    ``size`` is the estimated total size in bytes. Spark coalesces small shuffle partitions automatically, but does not
    split oversized ones for a group-by.
    """
    num_partitions = math.ceil(size / TASK_BYTES)
    has_enough_partitions = num_partitions <= int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        df if has_enough_partitions else df.repartition(num_partitions, key)
    ).groupBy(key)


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], names: list[str], payload_col: str, limit: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
    renamed = (batch.rename_columns(names) for batch in batches)
    chunks = (
        batch[rows]
        for batch in renamed
        for rows in iter_batch_slices(batch[payload_col], limit)
    )
    for block_id, chunk in enumerate(
        chunks, TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        size = len(text_bytes(chunk[payload_col])[0])
        yield pa.record_batch(
            {
                "block": [block_id],
                "size": [size],
                "rows": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_blocks(
    blocks: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for block_id, rows in zip(blocks["block"], blocks["rows"]):
        yield block_id.as_py(), pa.ipc.open_stream(
            rows.as_py(), options=options
        ).read_next_batch()


class Blocks:
    """Documents with all their columns, stored as numbered blocks of whole rows.

    The blocks are materialized, so every pass and every task retry sees the same rows at the same positions. A row is
    identified by its block id and row index, even if its ``doc_id`` is null or duplicated. Sizes are measured on
    ``payload_col``, which must be a string or binary column.
    """

    def __init__(self, docs: DataFrame, store: Store, payload_col: str = "text"):
        names, limit = docs.columns, BLOCK_BYTES
        # Spark cannot pass a column with a dot in its name to Python.
        renamed = docs.toDF(*map(str, range(len(names))))
        serialized = renamed.mapInArrow(
            lambda batches: _serialize_blocks(batches, names, payload_col, limit),
            "block long, size long, rows binary",
        )
        self.schema = docs.schema
        self.table = store(serialized, _BLOCK_WRITE_OPTIONS)
        self.count, self.text_bytes = self.table.selectExpr(
            "count(*)", "coalesce(sum(size), 0)"
        ).first()

    def map(
        self, func: Callable[[int, pa.RecordBatch], Sequence], schema: str
    ) -> DataFrame:
        """Apply ``func(block_id, rows)`` to each block and return its output columns as a DataFrame."""
        output_schema = arrow_schema(schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in _deserialize_blocks(batch):
                    yield from as_table(
                        func(block_id, rows), output_schema
                    ).to_batches()

        return self.table.mapInArrow(map_partition, schema)

    def map_with(
        self,
        notes: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], Sequence],
        schema: str | StructType,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the rows of the side input ``notes``, cogrouped by ``block``."""
        output_schema = arrow_schema(schema)

        def map_cogroup(block_table: pa.Table, block_notes: pa.Table) -> pa.Table:
            return as_table(
                func(*next(_deserialize_blocks(block_table)), block_notes),
                output_schema,
            )

        blocks, notes = (
            grouped(df, "block", self.text_bytes) for df in (self.table, notes)
        )
        return blocks.cogroup(notes).applyInArrow(map_cogroup, schema)

    def with_columns(
        self,
        notes: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Sequence],
        schema: str,
    ) -> DataFrame:
        """Add or replace the document columns in ``schema``, computed for each block by ``func(rows, notes)``."""
        added_schema = StructType.fromDDL(schema)
        fields = {field.name.lower(): field for field in [*self.schema, *added_schema]}

        def add_columns(
            block_id: int, rows: pa.RecordBatch, block_notes: pa.Table
        ) -> list:
            names = [name.lower() for name in [*rows.schema.names, *added_schema.names]]
            return list(
                dict(zip(names, [*rows.columns, *func(rows, block_notes)])).values()
            )

        return self.map_with(notes, add_columns, StructType(list(fields.values())))
