"""Time travel and rollback jobs for the yearly tile table.

Commits are numbered from 0. A rollback is a regular commit, so it can also be rolled back. It writes no tile data.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tilestats.defaults import TYPES, YEARS
from tilestats.sources import history
from tilestats.sources.tile_years import scan_tile_years, stored_tile_years


def list_tile_commits(
    spark: SparkSession, tile_years: str, last: int = history.DEFAULT_COMMIT_LIMIT
) -> DataFrame:
    """List the latest commits to the yearly tile table and the partitions each one modified."""
    return history.list_commits(spark, stored_tile_years(spark, tile_years), last)


def earlier_tile_years(
    spark: SparkSession,
    tile_years: str,
    commit: int,
    years: str | Iterable[int] = YEARS,
    types: str | Iterable[str] = TYPES,
) -> DataFrame:
    """Read the yearly tile table as of ``commit`` to reproduce previously published results."""
    return scan_tile_years(spark, tile_years, years, types, commit=commit)


def tile_year_changes(
    spark: SparkSession, tile_years: str, commit: int, until: int | None = None
) -> DataFrame:
    """List the tiles added, removed or updated after ``commit``, up to ``until`` (default: the latest commit)."""
    table = stored_tile_years(spark, tile_years)
    return history.diff_tiles(
        table.as_of(commit), table if until is None else table.as_of(until)
    )


def revert_tile_merge(spark: SparkSession, target: str, commit: int) -> DataFrame:
    """Revert a single bad merge in the yearly tile table, preserving all later merges.

    Its rows are also removed from the ledger, so ``merge-backlog`` reprocesses them if they are in the source. The
    batch ID stays recorded, so replaying the batch does not reinsert them.
    """
    stored_tile_years(spark, target).revert(commit)
    return scan_tile_years(spark, target)


def restore_tile_years(spark: SparkSession, target: str, commit: int) -> DataFrame:
    """Restore the yearly tile table, including its ledger and population, to an earlier commit."""
    stored_tile_years(spark, target).restore(commit)
    return scan_tile_years(spark, target)
