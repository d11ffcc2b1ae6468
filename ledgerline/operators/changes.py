"""What changed between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(earlier: DataFrame, later: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """One row per key that differs: ``keys, change, changed_columns``.

    ``change`` is ``added``, ``removed`` or ``changed``; the differing columns
    are named for changed rows only, in table order.  Two NULLs are equal,
    and so are two NaNs; ``ignore`` names columns that don't count.  Keys are
    unique and not NULL in both versions, so no key can gather rows in a task.
    """
    keys = list(keys)
    if set(earlier.columns) != set(later.columns):
        raise ValueError(f"columns differ: {sorted(set(earlier.columns) ^ set(later.columns))}")
    columns = [c for c in later.columns if c not in keys and c not in ignore]
    side = lambda df, name: df.select(*keys, F.struct(F.lit(True).alias("__there"), *columns).alias(name))
    both = side(earlier, "__old").join(side(later, "__new"), keys, "full")
    old, new = F.col("__old"), F.col("__new")
    differing = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns])) \
        if columns else F.array().cast("array<string>")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(F.size(differing) > 0, "changed")
    return both.select(*keys, change.alias("change"), F.when(old.isNotNull() & new.isNotNull(), differing).alias("changed_columns")) \
               .filter("change is not null")
