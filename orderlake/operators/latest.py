"""Latest row per key, as an aggregate so hot keys combine map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], ordered: Sequence[str],
                   rest: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``ordered``, nulls lowest.

    Implemented as ``max(struct(ordered..., rest...))`` grouped by the keys. A
    partial aggregate runs before the shuffle, so a key holding a large share
    of the rows is reduced on every map task instead of sorted in one task.
    Rows equal in every ``ordered`` column are told apart by the ``rest``
    columns, which makes the pick deterministic. Output: keys, ordered, rest.
    """
    packed = F.struct(*[F.col(c) for c in (*ordered, *rest)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*ordered, *rest)])
