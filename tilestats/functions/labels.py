"""Text formatting for legends, pop-ups and chart labels. Numbers are rounded half to even before formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_label(lower: str, upper: str, template: str, decimals: int = 0) -> Column:
    """Format two bounds with a template such as ``'{} to {}'``. Returns null if the lower bound is null."""
    pattern = template.format(*[f"%.{decimals}f"] * 2)
    return F.when(
        F.isnotnull(lower),
        F.format_string(pattern, F.bround(lower, decimals), F.bround(upper, decimals)),
    )


def speed_text(mbps: str) -> Column:
    """Format a speed as ``12.5 Mbps`` or ``40 Mbps``, or as ``No Data`` if it is null."""
    number_sql = f"IF({mbps} = rint({mbps}), format_string('%.0f', {mbps}), format_string('%.1f', {mbps}))"
    return F.expr(f"IF({mbps} IS NULL, 'No Data', {number_sql} || ' Mbps')")


def gap_label(country: str, percent: str) -> Column:
    """Format a label such as ``Name (-37%)``, or null if ``percent`` is null. Small negative values show as ``-0%``."""
    return F.expr(
        f"IF({percent} IS NULL, NULL, format_string('%s (%.0f%%)', {country}, rint({percent})))"
    )
