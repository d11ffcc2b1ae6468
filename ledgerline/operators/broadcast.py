"""Broadcasting only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcast when it holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is cheap even
    when the bound is exceeded.  Above the bound the frame is returned
    unmarked and the optimizer plans a shuffle join instead, with adaptive
    execution still free to switch strategy from measured sizes.
    """
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small
