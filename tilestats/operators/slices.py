"""Filter rows and select metrics by year, connection type, region, country and sample size."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import (
    MIN_K_TESTS,
    SLICE,
    TYPE_LABELS,
    checked_types,
    checked_years,
)
from tilestats.functions.windows import over

# Maps each weighting's report name to the summary column that holds its mean.
METRICS = {"tests": "avg_d_mbps", "population": "avg_d_mbps_w"}

_TYPE_CODES = {label: code for code, label in TYPE_LABELS.items()}


def recode_type(df: DataFrame, output_column: str) -> DataFrame:
    """Derive the ``internet_type`` label from the ``d_type`` code, or vice versa.

    Unknown codes pass through unchanged. Unknown labels map to null.
    """
    if output_column == "internet_type":
        cases = " ".join(
            f"WHEN '{code}' THEN '{label}'" for code, label in TYPE_LABELS.items()
        )
        return df.withColumn(
            output_column, F.expr(f"CASE d_type {cases} ELSE d_type END")
        )
    if output_column == "d_type":
        cases = " ".join(
            f"WHEN '{label}' THEN '{code}'" for label, code in _TYPE_CODES.items()
        )
        return df.withColumn(output_column, F.expr(f"CASE internet_type {cases} END"))
    raise ValueError(
        f"Can recode to 'internet_type' or 'd_type', not {output_column!r}"
    )


def filter_slices(
    df: DataFrame,
    years: str | Iterable[int] | None = None,
    types: str | Iterable[str] | None = None,
) -> DataFrame:
    """Keep the given years and connection types; ``None`` keeps all. The filter is pushed down to the scan."""
    if years is not None:
        df = df.filter(F.col("year").isin(*checked_years(years)))
    if types is not None:
        df = df.filter(F.col("d_type").isin(*checked_types(types)))
    return df


def filter_slice(
    df: DataFrame,
    year: int | None = None,
    d_type: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Filter to one year, one type (by code or label) and one ``region``; ``None`` skips that filter."""
    df = filter_slices(
        df,
        None if year is None else [year],
        None if d_type is None else [_TYPE_CODES.get(d_type, d_type)],
    )
    return df if region is None else df.filter(F.col("region") == region)


def filter_min_tests(summary: DataFrame, min_k_tests: float = MIN_K_TESTS) -> DataFrame:
    """Drop the country-years with too few tests to be ranked."""
    return summary.filter(F.col("k_tests") >= min_k_tests)


def mask_low_sample(summary: DataFrame, min_k_tests: float = MIN_K_TESTS) -> DataFrame:
    """Set the means to null for country-years with too few tests, keeping the rows."""
    has_min_tests = F.col("k_tests") >= min_k_tests
    return summary.withColumns(
        {mean: F.when(has_min_tests, F.col(mean)) for mean in METRICS.values()}
    )


def filter_countries(df: DataFrame, countries: Iterable[str] | DataFrame) -> DataFrame:
    """Keep the given countries. If ``countries`` is a DataFrame, semi join on all of its columns."""
    if isinstance(countries, DataFrame):
        return df.join(countries, countries.columns, "left_semi")
    return df.filter(F.col("country").isin(list(countries)))


def select_metric(
    summary: DataFrame, population_weighted: bool | None = None
) -> DataFrame:
    """Unpivot the means into ``metric`` and ``value``. ``population_weighted`` selects one; ``None`` keeps both."""
    metrics = (
        list(METRICS)
        if population_weighted is None
        else ["population" if population_weighted else "tests"]
    )
    structs = ", ".join(
        f"struct('{metric}' AS metric, {METRICS[metric]} AS value)"
        for metric in metrics
    )
    return summary.selectExpr(
        f"* EXCEPT ({', '.join(METRICS.values())})", f"inline(array({structs}))"
    )


def mark_latest_year(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add an ``is_latest`` flag for each group's latest year. Some countries may have no row for that year."""
    return df.selectExpr("*", f"year = max(year) {over(by)} AS is_latest")


def cross_join_slices(df: DataFrame, slice_source: DataFrame) -> DataFrame:
    """Cross join with the distinct ``(d_type, year)`` pairs in ``slice_source`` (at most two per year)."""
    slices = (
        slice_source.selectExpr(*SLICE)
        .distinct()
        .agg(F.expr(f"collect_list(struct({', '.join(SLICE)}))"))
    )
    return df.withColumn("_slices", slices.scalar()).selectExpr(
        "inline(_slices)", *df.columns
    )
