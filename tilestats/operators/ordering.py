"""Row numbers, ranks and running totals for groups too large for one task.

A plain window would sort each group in one task. Here the rows are range-partitioned evenly, each partition is
processed independently, and the totals of the preceding partitions are added as an offset. The partitions are
materialized so that every pass, and any retried task, sees the same partition boundaries.

The ``by`` columns must not contain nulls. ``order`` lists ascending sort columns and should end with a near-unique
one, so that long runs of equal values can also be split. Pass a materialized DataFrame: it is scanned once to sample
the partition boundaries and again to apply them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.functions.windows import (
    FRAME_BEFORE_CURRENT_ROW,
    FRAME_THROUGH_CURRENT_ROW,
    over,
)
from tilestats.workspace import materialize

# Relative differences between means below this size are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-13


def _range_partition_and_sort(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_range`` and a ``_serial`` consecutive within it."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    numbered = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    return materialize(numbered)


def _offsets(
    partitioned: DataFrame, weight: str, by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute the offsets for each group and partition.

    ``_first`` is the first serial number, ``_before`` is the group's weight in the preceding partitions and
    ``group_total`` is its weight across all partitions.
    """
    agg_exprs = (f"sum({weight}) AS _weight", "min(_serial) AS _first", *extra_aggs)
    totals = partitioned.groupBy(*by, "_range").agg(*map(F.expr, agg_exprs))
    return totals.selectExpr(
        "*",
        f"coalesce(sum(_weight) {over(by, ['_range'], FRAME_BEFORE_CURRENT_ROW)}, 0) AS _before",
        f"sum(_weight) {over(by)} AS group_total",
    )


def with_position(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    partitioned = _range_partition_and_sort(df, by, order)
    return partitioned.join(
        materialize(_offsets(partitioned, "1", by)), [*by, "_range"]
    ).selectExpr(
        *df.columns,
        "_before + _serial - _first + 1 AS position",
        "group_total AS group_size",
    )


def with_running_total(
    df: DataFrame, weight: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight`` within each group, and the ``group_total``."""
    partitioned = _range_partition_and_sort(df, by, order)
    return (
        partitioned.selectExpr(
            "*",
            f"sum({weight}) {over([*by, '_range'], ['_serial'], FRAME_THROUGH_CURRENT_ROW)} AS _within",
        )
        .join(_offsets(partitioned, weight, by), [*by, "_range"])
        .selectExpr(*df.columns, "_before + _within AS running", "group_total")
    )


def with_tie_value(
    df: DataFrame, column: str, by: Sequence[str], name: str
) -> DataFrame:
    """Add ``name``, a copy of the non-negative ``column`` in which values within floating-point error are made equal.

    Rounding would separate close values on either side of a rounding boundary. Instead, each value is bucketed on two
    logarithmic grids offset by half a cell. Close values share at least one cell, and each value is replaced by the
    minimum found in its cells.
    """
    cell_exprs = [
        f"2 * floor(ln({column}) / {2 * ROUNDING_TOLERANCE}D + {grid / 2}D) + {grid}"
        for grid in (0, 1)
    ]
    values = df.filter(f"{column} > 0").selectExpr(
        *by, column, f"explode(array({', '.join(cell_exprs)})) AS _cell"
    )
    extents = values.groupBy(*by, "_cell").agg(
        F.min(column).alias("_least"), F.max(column).alias("_most")
    )
    near_ties = materialize(extents.filter("_least < _most"))
    result = df.withColumn(name, F.col(column))
    if near_ties.isEmpty():
        return result
    for cell_expr in cell_exprs:
        joined = result.withColumn("_cell", F.expr(cell_expr)).join(
            near_ties, [*by, "_cell"], "left"
        )
        result = joined.selectExpr(*df.columns, f"least({name}, _least) AS {name}")
    return result


def with_ranks(
    df: DataFrame, key: str, by: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Rank rows by ascending ``key``, which must not contain nulls.

    ``rank_ordinal`` breaks ties using the ``ties`` columns; ``rank_average`` gives tied rows their mean rank. Ties are
    resolved within each partition. Only its minimum and maximum keys can span partitions, so only those two need a
    cross-partition lookup.
    """
    partitioned = _range_partition_and_sort(df, by, [key, *ties])
    # Find the last row with each partition's minimum key and the first row with its maximum key.
    boundary_aggs = (
        f"{agg}(struct({key} AS key, -_serial AS negated)) AS _{agg}"
        for agg in ("min", "max")
    )
    offsets = materialize(
        _offsets(partitioned, "1", by, *boundary_aggs).selectExpr(
            "*", "_before - _first + 1 AS _shift"
        )
    )
    min_key_span = "_min.key, _before + 1, _shift - _min.negated"
    max_key_span = "_max.key, _shift - _max.negated, _before + _weight"
    boundary_ranks = (
        offsets.selectExpr(
            *by, f"stack(2, {min_key_span}, {max_key_span}) AS ({key}, _start, _end)"
        )
        .groupBy(*by, key)
        .agg(F.expr("(min(_start) + max(_end)) / 2 AS _across"))
    )
    tie_window = over([*by, "_range", key])
    return (
        partitioned.join(offsets.select(*by, "_range", "_shift"), [*by, "_range"])
        .selectExpr(*df.columns, "_range", "_serial + _shift AS rank_ordinal")
        .selectExpr(
            "*",
            f"(min(rank_ordinal) {tie_window} + max(rank_ordinal) {tie_window}) / 2 AS _within",
        )
        .join(boundary_ranks, [*by, key], "left")
        .selectExpr(
            *df.columns, "rank_ordinal", "coalesce(_across, _within) AS rank_average"
        )
    )
