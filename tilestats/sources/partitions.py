"""Partitioned Parquet tables in which a job overwrites only its own partitions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilestats.filesystem import Folder

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def partition_name(keys: Sequence[str], values: Sequence) -> str:
    """The subfolder of a partition, such as ``d_type=fixed/year=2023``."""
    return "/".join(f"{key}={value}" for key, value in zip(keys, values, strict=True))


def cluster_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write: a small partition becomes one file, and a large one is split evenly."""
    return df.hint("rebalance", *keys)


def replace_partitions(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    target_partitions: Iterable[Sequence],
    compression: str = "snappy",
) -> None:
    """Overwrite the partitions present in ``df``, and truncate any ``target_partitions`` that receive no rows."""
    folder = Folder(df.sparkSession, path)
    names = (
        [partition_name(keys, values) for values in target_partitions]
        if folder.exists()
        else []
    )
    old_files = {name: files[0] for name in names if (files := folder.names(name))}

    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", compression=compression
    )
    writer.partitionBy(*keys).parquet(path)

    for name, old_file in old_files.items():
        if folder.exists(f"{name}/{old_file}"):
            df.drop(*keys).limit(0).write.parquet(
                f"{path}/{name}", mode="overwrite", compression=compression
            )


def append_to_partitions(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows to a table as new files.

    Spark's built-in append mode shares one staging directory between runs, so it would also commit files left behind
    by a killed run.
    """
    folder = Folder(df.sparkSession, path)
    with folder.draft() as staging_dir:
        df.write.parquet(f"{folder.path}/{staging_dir}", partitionBy=list(keys))
        for file in folder.descendants(staging_dir, len(keys) + 1):
            folder.rename(f"{staging_dir}/{file}", file)


def scan_partitions(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a partitioned table with its columns in schema order. Filters on partition keys prune partitions."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.read.schema(parsed_schema).parquet(path).selectExpr(*parsed_schema.names)
    )


def write_with_quarantine(df: DataFrame, path: str, status_column: str) -> DataFrame:
    """Write rows whose ``status_column`` is ``ok`` and quarantine the rest in one pass, then read all rows back.

    The two tables are stored in the ``lot=accepted`` and ``lot=quarantine`` partitions.
    """
    labeled_df = df.withColumn(
        "lot", F.expr(f"IF({status_column} = 'ok', '{ACCEPTED}', '{QUARANTINE}')")
    )
    replace_partitions(labeled_df, path, ["lot"], [[ACCEPTED], [QUARANTINE]])
    return scan_partitions(df.sparkSession, path, df.schema)
