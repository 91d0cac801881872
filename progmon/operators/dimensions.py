"""Joining the small dimension tables (registry, session catalogue) onto larger results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it is proven to hold at most this many rows;
# otherwise the join is left to the optimizer (sort-merge, or AQE's runtime choice).
BROADCAST_MAX_ROWS = 10_000


def small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension for broadcast after checking that it is small.

    The check reads at most ``max_rows + 1`` rows of the dimension, which is cheap; a
    dimension that turns out larger is returned unmarked.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
