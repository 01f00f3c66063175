"""Seeded random sampling that is independent of row order and partitioning."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.operators.ordering import with_running_total

REPLICATES = 300

# Number of rows whose draw counts are in memory at once, and the largest Poisson count 32 random bits can resolve.
_ROW_BATCH_SIZE = 512
_MAX_DRAWS = 12

# Number of evenly spaced start offsets within the first interval of a systematic sample.
_NUM_START_OFFSETS = 2**20


def bootstrap_means(
    df: DataFrame,
    value: str,
    weights: Mapping[str, str],
    by: Sequence[str],
    id_columns: Sequence[str],
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute weighted means of ``value`` per group and ``replicate``, sampling rows with replacement.

    ``weights`` maps each output column to its weight, and ``id_columns`` uniquely identify a row within its group.
    Replicate 0 is the original data. ``n_rows`` is the group size and ``n_drawn`` is the replicate size. A replicate
    with zero total weight has a null mean.

    Uses the Poisson bootstrap: each row is drawn Poisson(1) times per replicate, based on a hash of ``id_columns``.
    Rows need not be co-located: each batch computes partial sums, so a large group can span many tasks.
    """
    terms = [
        term
        for weight in weights.values()
        for term in (f"({value}) * ({weight})", weight)
    ]
    hashed = df.selectExpr(
        f"struct({', '.join(by)}) AS _group",
        f"xxhash64({seed}L, {', '.join(id_columns)}) AS _hash",
        f"array({', '.join(f'double(coalesce({term}, 0))' for term in ['1', *terms])}) AS _terms",
    )
    num_sums = len(terms) + 1
    sum_columns = ["n_drawn", *(f"_sum_{i}" for i in range(len(terms)))]
    poisson_pmf = np.exp(-1) / np.cumprod([1, *range(1, _MAX_DRAWS)])
    cdf_thresholds = (np.cumsum(poisson_pmf) * 2**32).astype(np.uint64)
    replicate_salts = np.random.default_rng(0).integers(
        2**64, size=replicates + 1, dtype=np.uint64
    )

    def draw_counts(hashes: np.ndarray) -> np.ndarray:
        bits = (hashes[:, None] ^ replicate_salts) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
        counts = np.searchsorted(cdf_thresholds, bits >> np.uint64(32), "right").astype(
            np.float64
        )
        counts[:, 0] = 1
        return counts

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, hashes = batch["_group"].to_pylist(), batch[
                "_hash"
            ].to_numpy().view(np.uint64)
            values = batch["_terms"].flatten().to_numpy().reshape(-1, num_sums)
            starts = [
                i for i in range(len(groups)) if i == 0 or groups[i] != groups[i - 1]
            ]
            sums = np.zeros((len(starts), replicates + 1, num_sums))
            for group_sums, start, end in zip(sums, starts, [*starts[1:], len(groups)]):
                for chunk in (
                    slice(i, min(i + _ROW_BATCH_SIZE, end))
                    for i in range(start, end, _ROW_BATCH_SIZE)
                ):
                    group_sums += draw_counts(hashes[chunk]).T @ values[chunk]
            sizes, replicate_ids = np.broadcast_arrays(
                sums[:, :1, 0].astype(np.int64), np.arange(replicates + 1)
            )
            columns = [
                batch["_group"].take(np.repeat(starts, replicates + 1)),
                replicate_ids.ravel(),
                sizes.ravel(),
            ]
            yield pa.record_batch(
                [*columns, *sums.reshape(-1, num_sums).T],
                ["_group", "replicate", "n_rows", *sum_columns],
            )

    schema = hashed.selectExpr(
        "_group",
        "0L AS replicate",
        "0L AS n_rows",
        *(f"0D AS {name}" for name in sum_columns),
    ).schema
    rebalanced = hashed.hint("rebalance", "_group").sortWithinPartitions(
        "_group", "_hash"
    )
    mean_exprs = (
        f"try_divide(sum(_sum_{2 * i}), sum(_sum_{2 * i + 1})) AS {name}"
        for i, name in enumerate(weights)
    )
    return (
        rebalanced.mapInArrow(compute_partial_sums, schema.toNullable())
        .selectExpr("_group.*", "* EXCEPT (_group)")
        .groupBy(*by, "replicate")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_drawn) AS n_drawn"),
            *map(F.expr, mean_exprs),
        )
    )


def systematic_sample(
    df: DataFrame,
    size_column: str,
    num_draws: int,
    by: Sequence[str],
    order_by: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Allocate exactly ``num_draws`` draws per group in proportion to ``size_column``, which must be positive.

    Adds ``expected_draws`` and ``draws``, the expected count rounded down or up. The cumulative size in ``order_by``
    order is sampled at fixed intervals from a random start, so the sample is also evenly spread along that order.
    Integer arithmetic ensures no draw is lost to rounding error. The input is scanned twice, so materialize it first.
    """
    if not 1 <= num_draws <= _NUM_START_OFFSETS:
        raise ValueError(
            f"Draws must be from 1 to {_NUM_START_OFFSETS}, got {num_draws}"
        )
    step = 2 ** (60 - num_draws.bit_length())
    totals = df.groupBy(*by).agg(F.expr(f"sum({size_column}) AS _total"))
    scaled = (
        df.join(totals, list(by))
        .selectExpr(
            *df.columns, f"{num_draws} * ({size_column} / _total) AS expected_draws"
        )
        .selectExpr("*", f"bigint(rint(expected_draws * {step})) AS _length")
    )
    offset = f"(2 * pmod(xxhash64({seed}L, {', '.join(by)}), {_NUM_START_OFFSETS}) + 1) * {step // (2 * _NUM_START_OFFSETS)}"
    return with_running_total(scaled, "_length", by, order_by).selectExpr(
        *df.columns,
        "expected_draws",
        f"int((running + {offset}) DIV {step} - (running - _length + {offset}) DIV {step}) AS draws",
    )
