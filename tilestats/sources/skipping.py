"""File-level data skipping for key lookups on sorted tables.

Each output directory records the min and max key of each of its files. A lookup may involve millions of keys, so they
are first aggregated to one range per coarse cell of the key space, and only those ranges are collected to the driver.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilestats.sources.partitions import partition_name

# An inclusive (min, max) key range, and a mapping from partition name to key ranges.
KeyRange = tuple
KeyRanges = dict[str, list[KeyRange]]

_MAX_PUSHDOWN_RANGES = 32


class SortKey(NamedTuple):
    """A table's sort ``column`` and its maximum ``rows_per_file``.

    ``cell`` is a bounded-cardinality SQL expression that tends to map nearby keys to the same value.
    """

    column: str
    cell: str
    rows_per_file: int


# One cell for each of the 4,096 zoom-6 tiles, plus one for all malformed keys.
BY_QUADKEY = SortKey("quadkey", "regexp_extract(quadkey, '^[0-3]{6}', 0)", 100_000)


def compute_file_ranges(
    df: DataFrame, column: str, depth: int
) -> dict[str, dict[str, KeyRange]]:
    """Return each file's key range by partition and file name. ``depth`` is the number of partition levels."""
    relative_path = F.expr(f"substring_index(_file, '/', {-depth - 1})")
    by_file = df.filter(F.isnotnull(column)).groupBy(
        F.col("_metadata.file_path").alias("_file")
    )
    file_ranges = defaultdict(dict)
    for path, low, high in (
        by_file.agg(relative_path, F.min(column), F.max(column)).drop("_file").collect()
    ):
        partition, _, name = path.rpartition("/")
        file_ranges[partition][name] = (low, high)
    return file_ranges


def compute_key_ranges(
    keys: DataFrame, partition_keys: Sequence[str], sort_key: SortKey
) -> KeyRanges:
    """Return ranges covering ``keys``, one per partition and cell. A cell with a single key yields a point range."""
    by_cell = keys.filter(F.isnotnull(sort_key.column)).groupBy(
        *partition_keys, F.expr(sort_key.cell)
    )
    key_ranges = defaultdict(list)
    for *values, _, low, high in by_cell.agg(
        F.min(sort_key.column), F.max(sort_key.column)
    ).collect():
        key_ranges[partition_name(partition_keys, values)].append((low, high))
    return dict(key_ranges)


def merge_ranges_by_cell(ranges: DataFrame, sort_key: SortKey) -> list[KeyRange]:
    """Merge ``(low, high)`` ranges into one covering range per cell, grouping by the cell of ``high``."""
    by_cell = ranges.withColumnRenamed("high", sort_key.column).groupBy(
        F.expr(sort_key.cell)
    )
    return [
        (low, high)
        for _, low, high in by_cell.agg(F.min("low"), F.max(sort_key.column)).collect()
    ]


def find_overlapping_files(
    file_ranges: dict[str, KeyRange], key_ranges: Iterable[KeyRange]
) -> list[str]:
    """Return the names of the files whose range overlaps any of ``key_ranges``."""
    lows, highs = zip(*sorted(key_ranges))
    running_max = list(accumulate(highs, max))
    candidates = (
        (name, low, bisect_right(lows, high))
        for name, (low, high) in file_ranges.items()
    )
    return [
        name
        for name, low, count in candidates
        if count and running_max[count - 1] >= low
    ]


def build_range_filter(column: str, key_ranges: KeyRanges) -> Column:
    """Build a pushdown predicate that covers all ``key_ranges`` and lets Parquet skip row groups and pages."""
    distinct_ranges = sorted(
        {key_range for ranges in key_ranges.values() for key_range in ranges}
    )
    if len(distinct_ranges) > _MAX_PUSHDOWN_RANGES:
        distinct_ranges = [
            (distinct_ranges[0][0], max(high for _, high in distinct_ranges))
        ]
    return reduce(
        or_,
        (F.col(column).between(low, high) for low, high in distinct_ranges),
        F.lit(False),
    )
