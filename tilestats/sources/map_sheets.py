"""Export a boundary layer as *sheets*: standard FeatureCollection files that are small enough for any mapping tool.

Features are assigned to sheets by cumulative byte size, so each sheet is assembled by one task and the file names sort
in layer order. :mod:`tilestats.sources.feature_collection` can read the output directory back.
"""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilestats.filesystem import Folder
from tilestats.operators.ordering import with_running_total
from tilestats.sources.geojson import PROPERTIES
from tilestats.workspace import materialize, short_lived

SHEET_BYTES = 16 << 20

_OPENING = '{"type":"FeatureCollection","features":[\n'
_CLOSING = "\n]}"
_FEATURE_JSON = f"""to_json(
    struct(
        'Feature' AS type,
        district_id AS id,
        struct({", ".join(f"{name} AS {name.upper()}" for name in PROPERTIES)}) AS properties,
        IF(geometry IS NULL, NULL, struct('MultiPolygon' AS type, geometry AS coordinates)) AS geometry
    ),
    map('ignoreNullFields', 'false')
)"""


def _build_sheets(layer: DataFrame, sheet_bytes: int) -> DataFrame:
    """Build the GeoJSON ``text`` of each ``sheet``. A feature is assigned to a sheet by its starting byte offset."""
    serialized = materialize(
        layer.selectExpr("0 AS layer", "district_id", f"{_FEATURE_JSON} AS text")
    )
    with_sizes = serialized.withColumn("size", F.octet_length("text"))
    with_offsets = with_running_total(with_sizes, "size", ["layer"], ["district_id"])
    features = F.array_join(
        F.sort_array(F.collect_list(F.struct("running", "text")))["text"], ",\n"
    )
    # Add a placeholder row so that the first sheet is written even for an empty layer.
    rows = with_offsets.selectExpr(
        f"(running - size) div {sheet_bytes} AS sheet", "running", "text"
    ).union(layer.sparkSession.sql("SELECT 0L, 0L, string(NULL)"))
    return rows.groupBy("sheet").agg(
        F.concat(F.lit(_OPENING), features, F.lit(_CLOSING)).alias("text")
    )


def write_sheets(
    layer: DataFrame, path: str, sheet_bytes: int = SHEET_BYTES, gzip: bool = False
) -> list[str]:
    """Write a layer, ordered by ``district_id``, to the new directory ``path`` and return the file names.

    A file holds up to ``sheet_bytes`` of features plus one more feature. A feature without a geometry is written with a
    null geometry, so that the others keep their positions. The directory is published atomically.
    """
    parent, name = posixpath.split(path)
    folder = Folder(layer.sparkSession, parent or ".")
    if sheet_bytes < 1:
        raise ValueError(f"A sheet needs room for a byte at least, not {sheet_bytes}")
    if folder.exists(name):
        raise FileExistsError(path)
    with folder.draft() as staging_dir, short_lived(layer.sparkSession):
        writer = _build_sheets(layer, sheet_bytes).write.partitionBy("sheet")
        writer.text(
            f"{folder.path}/{staging_dir}/parts", compression="gzip" if gzip else "none"
        )
        parts = sorted(
            folder.descendants(f"{staging_dir}/parts", 2),
            key=lambda part: (part.index("/"), part),
        )
        files = [f"sheet-{i:06d}.geojson{'.gz' * gzip}" for i in range(len(parts))]
        for part, file in zip(parts, files):
            folder.rename(f"{staging_dir}/parts/{part}", f"{staging_dir}/sheets/{file}")
        folder.rename(f"{staging_dir}/sheets", name)
    return files
