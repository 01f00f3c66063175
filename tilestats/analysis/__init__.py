"""Tile-level analyses that explain the country means and assess their reliability.

Inputs are the yearly tile table (newly computed or read from storage) and the prepared boundaries. ``placed`` refers to
yearly tiles with countries assigned by :func:`tilestats.operators.spatial.assign_countries`. The data can be heavily
skewed towards one country or slice, so no analysis sorts or collects such a group in a single task.
"""
