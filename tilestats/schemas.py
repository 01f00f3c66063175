"""Explicit schemas for the input and output tables."""

# Nested as polygons, rings, vertices, [lon, lat]. A polygon's first ring is its exterior; the others are holes.
GEOMETRY = "ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>"

_MEAN_FIELDS = "avg_d_kbps DOUBLE, avg_u_kbps DOUBLE, avg_lat_ms DOUBLE"
_QUARTER_FIELDS = "d_type STRING, year INT, quarter INT"

# Quarterly file schemas, by data type of the mean columns. Connection type, year and quarter appear only in the path.
TILE_FILE = f"quadkey STRING, {_MEAN_FIELDS}, tests BIGINT, devices BIGINT"
INTEGER_TILE_FILE = "quadkey STRING, avg_d_kbps BIGINT, avg_u_kbps BIGINT, avg_lat_ms BIGINT, tests BIGINT, devices BIGINT"
TEXT_TILE_FILE = "quadkey STRING, avg_d_kbps STRING, avg_u_kbps STRING, avg_lat_ms STRING, tests STRING, devices STRING"
TILE_FILES = {"double": TILE_FILE, "integer": INTEGER_TILE_FILE, "text": TEXT_TILE_FILE}

SPEED_TILES = f"{TILE_FILE}, {_QUARTER_FIELDS}, received_at TIMESTAMP"
TILE_FILE_ROWS = f"file_id BIGINT, {TEXT_TILE_FILE}"
POPULATION = "quadkey STRING, pop_2020 DOUBLE"
RAW_BOUNDARIES = (
    "feature_id BIGINT, name_en STRING, region_wb STRING, pop_est BIGINT, gdp_md_est DOUBLE, "
    f"iso_n3 STRING, wb_a3 STRING, geometry {GEOMETRY}"
)

INPUT_TABLES = {
    "speed_tiles": SPEED_TILES,
    "tile_files": "file_id BIGINT, file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    "tile_file_rows": TILE_FILE_ROWS,
    "local_files": "file_name STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    "population_tiles": POPULATION,
    "population_cells": "lon DOUBLE, lat DOUBLE, pop DOUBLE",
    "boundaries": RAW_BOUNDARIES,
    "district_features": "district_id BIGINT, geojson STRING",
    "report_selections": (
        "selection_id BIGINT, year INT, internet_type STRING, region_name STRING, top_n STRING, "
        "weighted BOOLEAN, countries ARRAY<STRING>"
    ),
}

TILE_YEARS = f"d_type STRING, year INT, {TILE_FILE}, pop_2020 DOUBLE"

# Counts parsed from strings may be fractional.
FRACTIONAL_TILE_YEARS = f"d_type STRING, year INT, quadkey STRING, {_MEAN_FIELDS}, tests DOUBLE, devices DOUBLE, pop_2020 DOUBLE"

SUMMARY = "country STRING, avg_d_mbps DOUBLE, avg_d_mbps_w DOUBLE, k_tests DOUBLE, year INT, d_type STRING"
