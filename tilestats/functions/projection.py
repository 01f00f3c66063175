"""The Equal Earth projection (Šavrič, Patterson and Jenny, 2019) on the WGS84 ellipsoid."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (in metres) and flattening.
SEMI_MAJOR_AXIS = 6378137
FLATTENING = 1 / 298.257223563

# The published coefficients of the Equal Earth polynomial.
A1 = 1.340264
A2 = -0.081106
A3 = 0.000893
A4 = 0.003796

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)
_POLAR_Q = 1 + (1 - _E2) * math.atanh(_E) / _E
_AUTHALIC_RADIUS = SEMI_MAJOR_AXIS * math.sqrt(_POLAR_Q / 2)


def _parametric_latitude(lat: str) -> str:
    sin_lat = f"sin(radians({lat}))"
    q = f"{1 - _E2}D * ({sin_lat} / (1 - {_E2}D * pow({sin_lat}, 2)) + atanh({_E}D * {sin_lat}) / {_E}D)"
    return f"asin(sqrt(3) * {q} / {2 * _POLAR_Q}D)"


def _project_to_metres(lon: str, theta: str) -> str:
    slope = f"{A1}D + 3 * {A2}D * pow({theta}, 2) + 7 * {A3}D * pow({theta}, 6) + 9 * {A4}D * pow({theta}, 8)"
    y_factor = f"{A1}D + {A2}D * pow({theta}, 2) + {A3}D * pow({theta}, 6) + {A4}D * pow({theta}, 8)"
    x = f"2 * {_AUTHALIC_RADIUS}D * radians({lon}) * cos({theta}) / (sqrt(3) * ({slope}))"
    return f"array({x}, {_AUTHALIC_RADIUS}D * {theta} * ({y_factor}))"


def equal_earth(geometry: str) -> Column:
    """Project a geometry from degrees to ``[x, y]`` metres with central meridian 0, preserving its nesting."""
    angles = f"transform(ring, vertex -> array(vertex[0], {_parametric_latitude('vertex[1]')}))"
    projected = (
        f"transform({angles}, angle -> {_project_to_metres('angle[0]', 'angle[1]')})"
    )
    return F.expr(
        f"transform({geometry}, polygon -> transform(polygon, ring -> {projected}))"
    )
