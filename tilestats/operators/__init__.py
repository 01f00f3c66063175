"""Reusable DataFrame transformations.

``by`` always lists the grouping columns, so that a single job can process every year, connection type and region.
Temporary columns are prefixed with an underscore and are dropped before an operator returns.
"""
