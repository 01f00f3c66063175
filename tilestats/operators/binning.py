"""Bin edges, bin assignment and histograms.

Means come from floating-point division, so a value that should equal a bin edge can land slightly to either side of
it. Bins are therefore assigned with a tolerance far smaller than any meaningful difference.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.functions.numeric import total
from tilestats.operators.ordering import with_position
from tilestats.workspace import materialize

HISTOGRAM_BINS = 20

# Relative differences up to this size are treated as floating-point error.
_EDGE_TOLERANCE = 1e-14


def evenly_spaced_percentiles(bins: int) -> list[float]:
    """Return the percentiles that bound ``bins`` equal-frequency bins."""
    return [100 * i / bins for i in range(bins + 1)]


def _deduplicate_edges(edges: str) -> str:
    return f"filter({edges}, (edge, i) -> i = 0 OR edge - {edges}[i - 1] > {_EDGE_TOLERANCE} * abs(edge))"


def value_extent(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the ``lowest`` and ``highest`` value across ``columns`` for each group."""
    min_exprs, max_exprs = (
        ", ".join(f"{agg}({name})" for name in columns) for agg in ("min", "max")
    )
    return df.groupBy(*by).agg(
        F.expr(f"array_min(array({min_exprs})) AS lowest"),
        F.expr(f"array_max(array({max_exprs})) AS highest"),
    )


def quantile_edges(
    df: DataFrame,
    column: str,
    percentiles: Sequence[float],
    by: Sequence[str],
    frequency: str = "1",
) -> DataFrame:
    """Return each group's distinct interpolated percentiles of published values as the array ``edges``.

    Each row counts ``frequency`` times. A group's distinct values are aggregated in one task, which is fine for
    countries; for tiles use :func:`ranked_quantile_edges`. Published values have few decimal places, so rounding
    recovers the exact edges.
    """
    fractions = ", ".join(f"{percentile / 100}D" for percentile in sorted(percentiles))
    return (
        df.groupBy(*by)
        .agg(
            F.expr(
                f"transform(percentile({column}, array({fractions}), {frequency}), edge -> round(edge, 8)) AS _edges"
            )
        )
        .selectExpr(*by, f"{_deduplicate_edges('_edges')} AS edges")
    )


def equal_frequency_edges(
    df: DataFrame, column: str, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Return :func:`quantile_edges` for up to ``bins`` equal-frequency bins."""
    return quantile_edges(df, column, evenly_spaced_percentiles(bins), by)


def ranked_quantile_edges(
    df: DataFrame,
    column: str,
    percentiles: Sequence[float],
    by: Sequence[str],
    ties: Sequence[str],
) -> DataFrame:
    """Compute exact quantile ``edges`` for groups of any size.

    Rows are numbered in parallel, then each edge is interpolated between its two nearest rows.
    """
    numbered = with_position(
        df.filter(f"{column} IS NOT NULL").selectExpr(*by, column, *ties),
        by,
        [column, *ties],
    )
    percentile_literals = ", ".join(f"{percentile}D" for percentile in percentiles)
    bounding_rows = (
        numbered.selectExpr("*", f"explode(array({percentile_literals})) AS _percent")
        .selectExpr("*", "(group_size - 1) * _percent AS _hundredths")
        .filter("abs((position - 1) * 100 - _hundredths) < 100")
    )
    edge_expr = f"min({column}) + (max({column}) - min({column})) * max(_hundredths % 100) / 100"
    return materialize(
        bounding_rows.groupBy(*by, "_percent")
        .agg(F.expr(f"{edge_expr} AS _edge"))
        .groupBy(*by)
        .agg(F.expr("sort_array(collect_list(_edge)) AS _edges"))
        .selectExpr(*by, f"{_deduplicate_edges('_edges')} AS edges")
    )


def bin_legend(edges: DataFrame, by: Sequence[str], first_bin: int = 0) -> DataFrame:
    """Return one row per bin, with ``bin``, ``lo`` and ``hi``."""
    return (
        edges.selectExpr("*", "posexplode_outer(edges) AS (_index, hi)")
        .filter("_index > 0")
        .selectExpr(
            *by,
            f"_index - 1 + {first_bin} AS bin",
            "get(edges, _index - 1) AS lo",
            "hi",
        )
    )


def assign_bins(
    df: DataFrame, column: str, edges: DataFrame, by: Sequence[str], first_bin: int = 0
) -> DataFrame:
    """Add ``bin``, ``lo`` and ``hi`` of the right-closed interval containing the value; the lowest edge is inclusive.

    All three are null if the value is null or out of range, or if the group has a single edge.
    """
    bins = bin_legend(edges, by, first_bin).selectExpr(
        *(f"{name} AS _{name}" for name in by), "bin", "lo", "hi"
    )
    low, high = (
        f"({column} {sign} {_EDGE_TOLERANCE} * abs({column}))" for sign in "-+"
    )
    in_bin = f"{low} <= hi AND IF(bin = {first_bin}, {high} >= lo, {low} > lo)"
    join_condition = " AND ".join([*(f"{name} = _{name}" for name in by), in_bin])
    return df.join(bins, F.expr(join_condition), "left").selectExpr(
        *df.columns, "bin", "lo", "hi"
    )


def histogram(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    sums: Mapping[str, str],
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a histogram with ``bins`` equal-width bins over each group's value range, including empty bins.

    Bins are ``[lo, hi)``, except the last, which includes ``hi``. If a group has one distinct value, its range is
    padded by 0.5 on each side. Nulls are ignored. ``sums`` maps output columns to the SQL expressions to sum. The
    input is scanned twice, so pass a materialized DataFrame.
    """
    values = df.filter(f"{column} IS NOT NULL")
    tolerance = f"{_EDGE_TOLERANCE} * greatest(abs(lowest), abs(highest))"
    padding = f"IF(highest - lowest <= {tolerance}, 0.5D, 0D)"
    extents = value_extent(values, [column], by).selectExpr(
        *by, f"lowest - {padding} AS lowest", f"highest + {padding} AS highest"
    )
    group_keys = [*by, "lowest", "highest"]
    position = f"{bins} * ({column} - lowest + {tolerance}) / (highest - lowest)"
    non_empty_bins = (
        values.join(materialize(extents), list(by))
        .groupBy(
            *group_keys, F.expr(f"int(least(floor({position}), {bins - 1})) AS bin")
        )
        .agg(*(total(expr).alias(name) for name, expr in sums.items()))
        .groupBy(*group_keys)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct(bin, struct({', '.join(sums)})))) AS _bins"
            )
        )
    )

    def edge_at(index: str) -> str:
        edge_expr = f"IF({index} = {bins}, highest, lowest + (highest - lowest) * ({index}) / {bins})"
        return f"IF(abs({edge_expr}) < 1e-9, 0D, {edge_expr})"

    return non_empty_bins.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *by,
        "bin",
        f"{edge_at('bin')} AS lo",
        f"{edge_at('bin + 1')} AS hi",
        *(f"coalesce(try_element_at(_bins, bin).{name}, 0) AS {name}" for name in sums),
    )
