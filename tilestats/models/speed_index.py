"""Quarterly speed index, adjusted for changes in the mix of tested tiles.

The model is ``ln(speed) = tile effect + quarter effect``, fitted by least squares weighted by test count. The millions
of tile fixed effects can be eliminated exactly, which leaves one normal equation per quarter. Its coefficients are
sums over tiles, so each task computes partial sums and no iteration is needed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.defaults import ZOOM
from tilestats.operators.rollup import with_parent_tile

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EQUATION_SCHEMA = (
    "d_type STRING, period INT, other INT, link DOUBLE, excess DOUBLE, n_rows BIGINT"
)
_INDEX_SCHEMA = (
    "d_type STRING, year INT, quarter INT, n_rows BIGINT, speed_index DOUBLE"
)


def _partial_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the normal equations for each batch of tiles and connection type.

    ``link`` is the weight with which shared tiles connect two periods. ``excess`` is a period's test-weighted sum of
    log speed deviations from the tile means.
    """
    for batch in batches:
        for d_type in batch["d_type"].unique():
            histories = batch["history"].filter(pc.equal(batch["d_type"], d_type))
            tile_idx = pc.list_parent_indices(histories).to_numpy()
            period, tests, log_sums, n_rows = (
                field.to_numpy() for field in histories.flatten().flatten()
            )
            periods, period_idx = np.unique(period, return_inverse=True)

            weights = np.zeros((len(histories), len(periods)))
            weights[tile_idx, period_idx] = tests
            tile_tests = weights.sum(axis=1)
            tile_means = np.bincount(tile_idx, log_sums) / tile_tests
            yield pa.record_batch(
                {
                    "d_type": pa.repeat(d_type, len(periods) ** 2),
                    "period": np.repeat(periods, len(periods)),
                    "other": np.tile(periods, len(periods)),
                    "link": (weights.T @ (weights / tile_tests[:, None])).ravel(),
                    "excess": np.diag(
                        np.bincount(period_idx, log_sums - tests * tile_means[tile_idx])
                    ).ravel(),
                    "n_rows": np.diag(np.bincount(period_idx, n_rows))
                    .ravel()
                    .astype(np.int64),
                }
            )


def _solve_index(equations: pa.Table) -> pa.Table:
    """Solve the aggregated equations for one connection type's index, with the earliest period fixed at 100."""
    periods, period_idx = np.unique(equations["period"].to_numpy(), return_inverse=True)
    adjacency = np.zeros((len(periods), len(periods)))
    adjacency[period_idx, np.searchsorted(periods, equations["other"].to_numpy())] = (
        equations["link"].to_numpy()
    )
    np.fill_diagonal(adjacency, 0)

    reachable = periods == periods[0]
    for _ in periods:
        reachable |= (adjacency[reachable] > 0).any(axis=0)
    free_idx = np.flatnonzero(reachable)[1:]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    deviation_sums = np.bincount(period_idx, equations["excess"].to_numpy())
    effects = np.zeros(len(periods))
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], deviation_sums[free_idx]
    )
    return pa.table(
        {
            "d_type": pa.repeat(equations["d_type"][0], len(periods)),
            "year": periods // 4,
            "quarter": periods % 4 + 1,
            "n_rows": np.bincount(period_idx, equations["n_rows"].to_numpy()).astype(
                np.int64
            ),
            "speed_index": pa.array(100 * np.exp(effects), mask=~reachable),
        }
    )


def mix_adjusted_speed_index(tiles: DataFrame, zoom: int = ZOOM) -> DataFrame:
    """Compute the speed index per connection type and quarter from raw tile rows.

    The index is null for quarters that no chain of shared tiles connects to the first quarter.
    """
    valid_tiles = tiles.filter(
        "quadkey IS NOT NULL AND tests > 0 AND avg_d_kbps > 0 AND avg_d_kbps < double('inf')"
    )
    histories = (
        with_parent_tile(valid_tiles, zoom)
        .groupBy("d_type", "quadkey", F.expr("year * 4 + quarter - 1 AS period"))
        .agg(
            F.expr("sum(tests) AS tests"),
            F.expr("sum(tests * ln(avg_d_kbps)) AS logs"),
            F.expr("count(*) AS n_rows"),
        )
        .groupBy("d_type", "quadkey")
        .agg(F.expr("collect_list(struct(period, tests, logs, n_rows)) AS history"))
        .drop("quadkey")
    )
    equations = (
        histories.mapInArrow(_partial_equations, _EQUATION_SCHEMA)
        .groupBy("d_type", "period", "other")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in ("link", "excess", "n_rows"))
        )
    )
    return equations.groupBy("d_type").applyInArrow(_solve_index, _INDEX_SCHEMA)
