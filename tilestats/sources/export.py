"""Export yearly tiles as plain Parquet for consumers that do not support the table's layers and commits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tilestats.defaults import MEASURES
from tilestats.filesystem import Folder
from tilestats.sources.tables import require_managed_table, store_table
from tilestats.sources.tile_years import Slice, stored_slices, stored_tile_years
from tilestats.workspace import run_concurrently

EXPORT_NAME = "internet_speed_{d_type}_{year}_by_quadkey_{zoom}.parquet.gz"
EXPORT_COLUMNS = ("quadkey", *MEASURES, "pop_2020")


def export_slices(
    spark: SparkSession, path: str, target: str, slices: Sequence[Slice]
) -> DataFrame:
    """Export each of the ``slices`` of the table at ``path`` as a gzip-compressed Parquet dataset under ``target``.

    All slices are read from the same commit, with one row per tile. Existing exports are overwritten even if the slice
    is now empty; empty slices with no existing export are skipped. Returns each written ``path`` and its ``n_tiles``.
    """
    table = stored_tile_years(spark, path)
    folder = Folder(spark, target)
    if f"{folder.path}/".startswith(f"{table.path}/"):
        raise ValueError(f"An export must not lie inside the table {path}")
    names = {
        key: EXPORT_NAME.format(
            d_type=key[0], year=key[1], zoom=table.properties["zoom"]
        )
        for key in slices
    }
    nonempty = stored_slices(table)
    existing = folder.names()
    pending = [
        (key, f"{folder.path}/{name}")
        for key, name in names.items()
        if key in nonempty or name in existing
    ]
    for _, destination in pending:
        require_managed_table(spark, destination)

    def export_slice(key: Slice, destination: str) -> tuple:
        tiles = (
            table.read([key]).select(*EXPORT_COLUMNS).sortWithinPartitions("quadkey")
        )
        return *key, destination, store_table(tiles, destination, "gzip").count()

    results = run_concurrently(spark, export_slice, pending)
    return spark.createDataFrame(
        results, "d_type STRING, year INT, path STRING, n_tiles BIGINT"
    )
