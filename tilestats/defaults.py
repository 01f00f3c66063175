"""Defaults and key columns shared by all jobs, and validators for the arguments that override them."""

from collections.abc import Iterable
from itertools import product

YEARS = (2019, 2020, 2021, 2022, 2023, 2024)
QUARTERS = (1, 2, 3, 4)
TYPES = ("fixed", "mobile")

# Display labels for connection types in reports.
TYPE_LABELS = {"fixed": "Fixed Internet", "mobile": "Mobile Internet"}

# Speed tests are published on tiles of about 600 m and joined to population on tiles of about 5 km.
SOURCE_ZOOM = 16
ZOOM = 13

# The region that contains every feature, and the default report year.
WORLD = "World"
REPORT_YEAR = 2023

# Minimum yearly test count, in thousands, for a country to be ranked.
MIN_K_TESTS = 1

MEANS = ("avg_d_kbps", "avg_u_kbps", "avg_lat_ms")
COUNTS = ("tests", "devices")
MEASURES = MEANS + COUNTS

# A slice is one connection type in one year.
SLICE = ("d_type", "year")
QUARTER = ("d_type", "year", "quarter")
COUNTRY_SLICE = ("country", "year", "d_type")
REGION_SLICE = ("region", "year", "d_type")


def _items(values: str | Iterable) -> list:
    return (
        [item.strip() for item in values.split(",")]
        if isinstance(values, str)
        else list(values)
    )


def checked_years(years: str | Iterable[int]) -> tuple[int, ...]:
    """Parse an iterable or comma-separated string into distinct years in ascending order."""
    unique_years = tuple(sorted({int(year) for year in _items(years)}))
    if not unique_years:
        raise ValueError("At least one year is required")
    return unique_years


def checked_types(types: str | Iterable[str]) -> tuple[str, ...]:
    """Parse an iterable or comma-separated string into distinct connection types, rejecting unknown ones."""
    unique_types = tuple(dict.fromkeys(_items(types)))
    if not unique_types or not set(unique_types) <= set(TYPES):
        raise ValueError(f"Connection types must be among {TYPES}, got {unique_types}")
    return unique_types


def validate_slices(
    years: str | Iterable[int], types: str | Iterable[str]
) -> list[tuple[str, int]]:
    """Validate the arguments and return every (connection type, year) combination."""
    return list(product(checked_types(types), checked_years(years)))


def validate_zoom(zoom: int, max_zoom: int = ZOOM) -> int:
    """Return ``zoom`` after checking that it is between 1 and ``max_zoom``, the zoom level of the input data."""
    if not 1 <= zoom <= max_zoom:
        raise ValueError(f"Zoom must be from 1 to {max_zoom}, got {zoom}")
    return zoom
