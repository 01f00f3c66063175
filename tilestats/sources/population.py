"""Read and refresh the population table."""

from pyspark.sql import DataFrame, SparkSession

from tilestats import schemas
from tilestats.operators.population import clean_population, upsert_population
from tilestats.sources.versioned import VersionedTable, latest_commit

REFRESHED_POPULATION = (
    "quadkey STRING, action STRING, pop_2020 DOUBLE, old_pop_2020 DOUBLE"
)


def scan_population(spark: SparkSession, path: str) -> DataFrame:
    """Read ``quadkey`` and ``pop_2020`` from plain Parquet or from the latest snapshot of a refreshed table.

    Non-finite values are read as null.
    """
    if latest_commit(spark, path):
        return clean_population(
            VersionedTable(spark, path, REFRESHED_POPULATION).read()
        )
    return clean_population(spark.read.schema(schemas.POPULATION).parquet(path))


def refresh_population(
    path: str, update: DataFrame, edition: str, initial: DataFrame
) -> DataFrame:
    """Upsert ``update`` into the table at ``path``, seeding it from ``initial`` if new, and return the updated table.

    Each row records the ``action`` applied to it. The refresh is atomic and idempotent: readers see either the old or
    the new table, and an ``edition`` that was already applied is skipped.
    """
    table = VersionedTable(update.sparkSession, path, REFRESHED_POPULATION)
    if not table.has_applied(edition):
        table.commit(
            edition,
            upsert_population(table.read() if table.commits else initial, update),
        )
    return table.read()
