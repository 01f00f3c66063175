"""Population-weighted statistics of speed tests on map tiles, computed with Spark.

The packages are layered in this order: ``functions`` (column expressions), ``operators`` (DataFrame
transformations), ``sources`` (file I/O), then ``reports``, ``analysis``, ``models`` and ``streaming``. ``plans``
composes them into jobs that run on a directory of input tables.
"""

__version__ = "0.1.0"
