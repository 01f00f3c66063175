"""Read and write the published summary as a single, portable UTF-8 CSV file."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tilestats import schemas
from tilestats.defaults import COUNTRY_SLICE
from tilestats.filesystem import Folder

SUMMARY_FILE = "country_summary.csv"

METRIC_COLUMNS = ("avg_d_mbps", "avg_d_mbps_w", "k_tests")

# Escape quotes by doubling them (RFC 4180) and preserve whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_summary(summary: DataFrame, path: str) -> None:
    """Write the summary to ``path``, atomically replacing any existing file. Nulls are written as empty fields.

    Writing from a single task is safe because the summary has only one row per country, year and type.
    """
    parent, name = posixpath.split(path)
    folder = Folder(summary.sparkSession, parent or ".")
    sorted_df = summary.repartition(1).sortWithinPartitions("year", "d_type", "country")
    with folder.draft() as staging_dir:
        sorted_df.selectExpr("country", *METRIC_COLUMNS, "year", "d_type").write.csv(
            f"{folder.path}/{staging_dir}", **_CSV_OPTIONS
        )
        (part_file,) = folder.names(staging_dir)
        folder.replace_file(f"{staging_dir}/{part_file}", name)


def scan_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a published summary, failing on a mismatched header or a malformed record."""
    reader = spark.read.schema(schemas.SUMMARY).options(**_CSV_OPTIONS)
    df = reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
    # Country is never null, so an empty field represents an empty string.
    return df.selectExpr(
        "coalesce(country, '') AS country", *COUNTRY_SLICE[1:], *METRIC_COLUMNS
    )
