"""Type coercion and validation for raw tile rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import MEANS, MEASURES, SOURCE_ZOOM
from tilestats.functions.numeric import finite_or_null, parse_number
from tilestats.functions.quadkeys import is_quadkey
from tilestats.workspace import spread

# Maximum number of copies of one row that a single task emits.
COPIES_PER_TASK = 50_000


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing the missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")
    return df


def coerce_numeric(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Parse string columns as doubles and replace invalid or non-finite values with null, keeping all rows."""
    dtypes = dict(df.dtypes)
    string_columns = [name for name in columns if dtypes[name] == "string"]
    float_columns = [
        name for name in columns if dtypes[name] in ("string", "float", "double")
    ]
    if string_columns:
        df = df.withColumns({name: parse_number(name) for name in string_columns})
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def coerce_and_count_invalid(
    df: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Apply :func:`coerce_numeric` and add ``n_bad``, the number of values in each row that were coerced to null."""
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in columns)
    coerced = coerce_numeric(
        df.selectExpr("*", f"{non_null_count} AS _present"), columns
    )
    return coerced.selectExpr(
        "* EXCEPT (_present)", f"_present - ({non_null_count}) AS n_bad"
    )


def flag_duplicates(df: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Add ``is_repeat``, which is true for all but one row in each set of exact duplicates.

    Duplicates are counted before the shuffle and exploded again after it, which avoids the skew of a window sending
    them all to one task. Heavily duplicated rows are first split into chunks that are distributed across tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies"))
    non_skewed = counts.filter(f"_copies <= {copies_per_task}").selectExpr(
        "*", "0L AS _from"
    )
    skewed = (
        counts.filter(f"_copies > {copies_per_task}")
        .selectExpr(
            "*", f"explode(sequence(0L, _copies - 1, {copies_per_task}L)) AS _from"
        )
        .transform(spread, *df.columns, "_from")
    )
    return (
        non_skewed.unionByName(skewed)
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {copies_per_task}, _copies) - 1)) AS _copy",
        )
        .selectExpr("* EXCEPT (_copies, _from, _copy)", "_copy > 0 AS is_repeat")
    )


def with_validation_status(tiles: DataFrame) -> DataFrame:
    """Add ``verdict``, the first validation check that each row fails.

    ``null_key`` and ``bad_key`` rows are not valid source tiles, ``no_tests`` rows have zero weight,
    ``missing_measure`` rows bias means and ``repeat`` rows are double-counted. All other rows are ``ok``.
    """
    require_columns(tiles, ("quadkey", *MEASURES))
    has_missing_measure = F.isnull("devices")
    for name in MEANS:
        has_missing_measure |= F.isnull(finite_or_null(name))
    failure_reason = (
        F.when(F.isnull("quadkey"), "null_key")
        .when(~is_quadkey("quadkey", SOURCE_ZOOM), "bad_key")
        .when(F.expr("coalesce(tests, 0) = 0"), "no_tests")
        .when(has_missing_measure, "missing_measure")
        .when(F.col("is_repeat"), "repeat")
    )
    return (
        flag_duplicates(tiles)
        .withColumn("verdict", failure_reason.otherwise("ok"))
        .drop("is_repeat")
    )
