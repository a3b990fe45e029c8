"""Keep one row (or one version) per key.

Picking the newest or oldest row per key is written as an aggregate of a struct
(``max``/``min`` of ``struct(order..., payload...)``) rather than a ranking window.
The aggregate is partial: each task reduces its own rows per key before the
shuffle, so a key repeated millions of times (a re-sending device, a feed that
lands the same record in every file) costs one row per task in the exchange
instead of sorting the whole group inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool,
          tie: Sequence[str] | None = None) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    tie = list(tie) if tie is not None else rest
    # Order columns first, then tie-breakers, then everything else.
    payload = order + [c for c in tie if c not in order] + [c for c in rest if c not in tie]
    best = F.max if newest else F.min
    packed = best(F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(payload)])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_best._{i}").alias(c) for i, c in enumerate(payload)]) \
        .select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   tie: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Ties on ``order`` are broken by the ``tie`` columns (default: all other columns),
    so the result is deterministic.  NULL order values lose to any non-NULL value.
    """
    return _pick(df, keys, order, newest=True, tie=tie)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  tie: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values.

    NULL order values sort first under ``min`` of a struct, so callers that must
    ignore NULL order values filter them out beforehand.
    """
    return _pick(df, keys, order, newest=False, tie=tie)


def latest_batch(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep every row of the newest version per key (a dense-rank-1 filter).

    The newest version is found with a partial ``max`` aggregate per key and joined
    back on the key alone, keeping rows whose version is not below it, so no task has
    to hold a whole key group.  The result stays hash-partitioned by the key, so a
    following aggregate by the key adds no shuffle.
    """
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    versioned = df.withColumn("_version", F.struct(*order_cols))
    renamed = [f"_newest_key{i}" for i in range(len(keys))]
    newest = (versioned.groupBy(*keys).agg(F.max("_version").alias("_newest"))
              .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], "_newest"))
    cond = [F.col(k) == F.col(r) for k, r in zip(keys, renamed)] + [F.col("_version") >= F.col("_newest")]
    return versioned.join(newest, cond, "left_semi").drop("_version")
