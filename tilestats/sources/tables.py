"""Access to the input tables, stored in a single directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tilestats.filesystem import Folder
from tilestats.operators.cleaning import require_columns
from tilestats.schemas import INPUT_TABLES


@dataclass(frozen=True)
class ChosenTables:
    """A ``folder`` of input tables, with optional path overrides for ``population`` and ``boundaries``."""

    folder: str
    population: str | None = None
    boundaries: str | None = None


Tables = str | ChosenTables


def table_path(data_dir: Tables, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a directory of them."""
    if not isinstance(data_dir, ChosenTables):
        return f"{data_dir}/{name}.parquet"
    overrides = {
        "population_tiles": data_dir.population,
        "boundaries": data_dir.boundaries,
    }
    return overrides.get(name) or table_path(data_dir.folder, name)


def read_table(
    spark: SparkSession, data_dir: Tables, name: str, strict: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Missing columns are read as nulls by default. With ``strict``, the file schema is checked and they raise an error.
    """
    path = table_path(data_dir, name)
    schema = INPUT_TABLES[name]
    if strict:
        require_columns(spark.read.parquet(path), StructType.fromDDL(schema).names)
    return spark.read.schema(schema).parquet(path)


def require_managed_table(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the directory contains anything other than a job's ``part-*`` output files."""
    if not all(name.startswith("part-") for name in Folder(spark, path).names()):
        raise FileExistsError(
            f"{path} holds something other than a table that a job has stored"
        )


def store_table(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet and read it back. Refuses to overwrite anything but a previously written table."""
    require_managed_table(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
