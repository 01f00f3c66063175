"""Quadkey and coordinate conversions for the Mercator tile grid.

A quadkey has one base-4 digit per zoom level, and its first ``k`` digits identify its ancestor at zoom ``k``. Its
numeric value (its *code*) is a Morton code that interleaves the bits of the tile's column and row. Columns increase
eastwards from longitude -180 and rows increase southwards from the top of the map.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ZOOM = 23

# Latitude limit of the square Mercator map, and tile size in pixels.
MAX_LATITUDE = 85.05112878
TILE_PIXELS = 256

# Authalic radius: the radius of a sphere with the same surface area as the Earth.
EARTH_RADIUS_KM = 6371.0072

_EVEN_BITS = 0x5555555555555555

# (shift, mask) steps for Morton decoding: compact bits, then pairs, nibbles, bytes and words.
_PACKING_STEPS = (
    (1, 0x3333333333333333),
    (2, 0x0F0F0F0F0F0F0F0F),
    (4, 0x00FF00FF00FF00FF),
    (8, 0x0000FFFF0000FFFF),
    (16, 0x00000000FFFFFFFF),
)


def _is_quadkey_sql(quadkey: str, zoom: int | None = None) -> str:
    length = zoom or f"1,{MAX_ZOOM}"
    return rf"{quadkey} RLIKE r'\A[0-3]{{{length}}}\z'"


def is_quadkey(quadkey: str, zoom: int | None = None) -> Column:
    """Check whether the entire string is a valid quadkey, with exactly ``zoom`` digits if specified."""
    return F.expr(_is_quadkey_sql(quadkey, zoom))


def parent_tile(quadkey: str, zoom: int | str) -> Column:
    """Truncate a quadkey to its ancestor at ``zoom``. Keys are not validated, and shorter keys are left unchanged."""
    return F.expr(f"substring({quadkey}, 1, {zoom})")


def centre_key(quadkey: str) -> Column:
    """Return the quadkey of the tile's south-east child, whose north-west corner is the tile's centre."""
    return F.expr(f"concat(nullif({quadkey}, ''), '3')")


def tile_code(quadkey: str) -> Column:
    """Parse a quadkey as a base-4 number to get its Morton code. Returns null for an invalid quadkey."""
    return F.expr(
        f"CASE WHEN {_is_quadkey_sql(quadkey)} THEN bigint(conv({quadkey}, 4, 10)) END"
    )


def code_to_quadkey(code: str, zoom: int) -> Column:
    """Convert a Morton code to a quadkey. This is the inverse of :func:`tile_code`."""
    return F.expr(f"lpad(conv(string({code}), 10, 4), {zoom}, '0')")


def _pack_even_bits(code: str) -> Column:
    # The shifted bits never overlap, so `x | x >> s` equals `x * (2^s + 1) >> s`, which references x only once.
    bits = f"({code} & {_EVEN_BITS})"
    for shift, mask in _PACKING_STEPS:
        bits = f"(shiftright({bits} * {2**shift + 1}, {shift}) & {mask})"
    return F.expr(bits)


def tile_column(code: str) -> Column:
    """Extract the tile column from a Morton code."""
    return _pack_even_bits(f"({code})")


def tile_row(code: str) -> Column:
    """Extract the tile row from a Morton code."""
    return _pack_even_bits(f"shiftright({code}, 1)")


def to_quadkey(column: str, row: str, zoom: int) -> Column:
    """Encode a tile column and row as a quadkey. Parsing binary digits as base 4 spaces them out for interleaving."""
    return code_to_quadkey(
        f"bigint(conv(bin({column}), 4, 10)) + 2 * bigint(conv(bin({row}), 4, 10))",
        zoom,
    )


def column_longitude(column: str, zoom: int | str) -> Column:
    """Return the longitude of a tile column's west edge. Add 0.5 to the column to get its centre."""
    return F.expr(f"360D * ({column}) / shiftleft(1L, {zoom}) - 180")


def row_latitude(row: str, zoom: int | str) -> Column:
    """Return the latitude of a tile row's north edge. Add 0.5 to the row to get its centre."""
    return F.expr(
        f"degrees(atan(sinh(pi() * (1 - 2D * ({row}) / shiftleft(1L, {zoom})))))"
    )


def tile_area_km2(row: str, zoom: int | str) -> Column:
    """Compute the surface area of a tile in the given row, using sin(latitude) = tanh(Mercator y)."""
    sin_north, sin_south = (
        f"tanh(pi() * (1 - 2D * ({row} + {edge}) / shiftleft(1L, {zoom})))"
        for edge in (0, 1)
    )
    return F.expr(
        f"2 * pi() * {EARTH_RADIUS_KM**2}D / shiftleft(1L, {zoom}) * ({sin_north} - {sin_south})"
    )


def column_position(lon: str, zoom: int) -> Column:
    """Convert a longitude to a fractional tile column, measured from the map's west edge."""
    return F.expr(f"(({lon}) + 180) / 360 * {2**zoom}")


def row_position(lat: str, zoom: int) -> Column:
    """Convert a latitude, clamped to the map's bounds, to a fractional tile row measured from the top."""
    sin_lat = f"sin(radians(least(greatest({lat}, -{MAX_LATITUDE}D), {MAX_LATITUDE}D)))"
    return F.expr(
        f"(0.5D - ln((1 + {sin_lat}) / (1 - {sin_lat})) / (4 * pi())) * {2**zoom}"
    )


def tile_at(position: str, zoom: int) -> Column:
    """Return the tile column or row containing a position, rounding to the nearest pixel as the tile system does."""
    return F.expr(
        f"least(greatest(floor({position} + 0.5D / {TILE_PIXELS}), 0), {2**zoom - 1})"
    )
