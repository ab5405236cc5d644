"""Size-checked broadcast of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with up to this many rows is shipped to every task instead of shuffling the fact side.
BROADCAST_ROW_LIMIT = 200_000

# Size checks already made in this process: (plan hash, input files) -> fits. A dimension read again
# over the same files is not counted again; new or changed files give a new key.
_CHECKED: dict[tuple, bool] = {}


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``dim`` only when a count proves it holds at most ``max_rows`` rows.

    A larger dimension is returned unchanged and the planner picks a shuffle join for it.
    """
    key = (dim.semanticHash(), tuple(sorted(dim.inputFiles())), max_rows)
    fits = _CHECKED.get(key)
    if fits is None:
        fits = dim.limit(max_rows + 1).count() <= max_rows
        _CHECKED[key] = fits
    return F.broadcast(dim) if fits else dim
