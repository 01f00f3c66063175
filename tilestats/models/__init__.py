"""Statistical models of tile speed. Spark aggregates the tiles; only a few statistics are collected to the driver."""
