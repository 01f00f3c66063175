"""Rankings, rank changes and top-N selection.

These window functions process each group in one task, which is fine for groups of countries or years. :func:`top_n`
also scales to large groups, because Spark applies the per-group limit within each task before the shuffle. For full
rankings of tiles see :mod:`tilestats.operators.ordering`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.functions.windows import FRAME_THROUGH_CURRENT_ROW, over

NUM_SHADES = 5

# Lower-ranked rows reuse the shade of the row at this rank.
MAX_SHADED_RANK = 11


def rank_ordinal(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    ties: Sequence[str] = ("feature_id",),
    name: str = "rank",
) -> DataFrame:
    """Add ordinal ranks (1, 2, 3) by descending value, with nulls last and the ``ties`` columns as tie-breakers."""
    return df.selectExpr(
        "*", f"row_number() {over(by, [f'{column} DESC NULLS LAST', *ties])} AS {name}"
    )


def rank_average(
    df: DataFrame, column: str, by: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Add average ranks (1, 2.5, 2.5, 4) by descending value. Ties share their mean rank and nulls get a null rank."""
    order = [f"{column} DESC NULLS LAST"]
    min_rank = f"rank() {over(by, order)}"
    max_rank = f"count(*) {over(by, order)}"
    return df.selectExpr(
        "*", f"IF({column} IS NULL, NULL, ({min_rank} + {max_rank}) / 2) AS {name}"
    )


def rank_per_year(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Add each row's ordinal ``rank`` within its group and year."""
    return rank_ordinal(df, column, [*by, "year"])


def weighting_rank_shift(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``rank`` by ``mbps``, ``rank_w`` by ``mbps_w`` and ``rank_shift``, positive if the weighted rank is worse."""
    ranked = rank_ordinal(
        rank_ordinal(df, "mbps", by), "mbps_w", by, ties=["rank"], name="rank_w"
    )
    return ranked.selectExpr("*", "rank_w - rank AS rank_shift")


def with_previous_year(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``<column>_last``, the previous year's value, or null if that year is missing.

    Rows must be unique on ``by`` and ``year``.
    """
    window = over(by, ["year"])
    return df.selectExpr(
        "*",
        *(
            f"IF(lag(year) {window} = year - 1, lag({name}) {window}, NULL) AS {name}_last"
            for name in columns
        ),
    )


def yoy_rank_change(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``rank_change``, the year-over-year rank improvement as an integer, or 0 if either ``rank`` is missing."""
    return with_previous_year(ranked, ["rank"], by).selectExpr(
        "* EXCEPT (rank_last)", "int(coalesce(rank_last - rank, 0)) AS rank_change"
    )


def with_rank_movement(df: DataFrame, column: str = "rank_change") -> DataFrame:
    """Add the ``direction`` of a rank change and its magnitude ``places_moved``, which is null if unchanged."""
    return df.selectExpr(
        "*",
        f"CASE WHEN {column} > 0 THEN 'up' WHEN {column} < 0 THEN 'down' ELSE 'same' END AS direction",
        f"nullif(abs({column}), 0) AS places_moved",
    )


def percent_of_max(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Add ``pct_of_max``, the value as a percentage of the group maximum."""
    return df.selectExpr(
        "*", f"try_divide(100 * {column}, max({column}) {over(by)}) AS pct_of_max"
    )


def shade_class(
    df: DataFrame, column: str, by: Sequence[str], shades: int = NUM_SHADES
) -> DataFrame:
    """Add ``shade``, the index of the value's equal-width bin between the group minimum and maximum."""
    group_min = f"min({column}) {over(by)}"
    group_max = f"max({column}) {over(by)}"
    # The tolerance stops floating-point error from pushing a value exactly on a bin edge into the bin below.
    bin_idx = f"int(floor(try_divide({shades} * ({column} - {group_min}), {group_max} - {group_min}) + 1e-9))"
    clamped_bin = f"IF(_step >= {shades}, {shades - 1}, _step)"
    desc_window = over(by, [f"{column} DESC NULLS LAST"], FRAME_THROUGH_CURRENT_ROW)
    return df.selectExpr("*", f"{bin_idx} AS _step").selectExpr(
        "* EXCEPT (_step)",
        f"""IF(row_number() {desc_window} > {MAX_SHADED_RANK},
               nth_value({clamped_bin}, {MAX_SHADED_RANK}) {desc_window}, {clamped_bin}) AS shade""",
    )


def sort_by_metric(
    df: DataFrame, column: str, by: Sequence[str], ties: Sequence[str] = ("feature_id",)
) -> DataFrame:
    """Sort ranked rows by group, then by descending value. Ranking has already put each group in one partition."""
    return df.sortWithinPartitions(*by, F.desc_nulls_last(column), *ties)


def top_n(
    df: DataFrame,
    n: int,
    by: Sequence[str],
    order: Sequence[str],
    place: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with the row number in column ``place`` if given."""
    numbered = df.selectExpr("*", f"row_number() {over(by, order)} AS _place").filter(
        f"_place <= {int(n)}"
    )
    return (
        numbered.withColumnRenamed("_place", place)
        if place
        else numbered.drop("_place")
    )
