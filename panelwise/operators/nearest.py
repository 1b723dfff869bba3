"""Match each target period to the nearest observed period of the same entity.

Targets and observations are unioned and partitioned by entity.  One ordered
window carries the latest observation at or before each target forward, a
second window in descending order carries the next observation at or after
it, and the closer of the two wins (the earlier on a tie).  This costs one
shuffle and two sorts, with no targets-by-observations fan-out, and it has no
distance limit.  An entity's rows are bounded by its periods plus its
targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_period_join(
    targets: DataFrame,
    observations: DataFrame,
    entity: str,
    target_period: str,
    obs_period: str,
    payload: Sequence[str],
    matched_col: str = "matched_period",
    distance_col: str = "distance",
) -> DataFrame:
    """For every target row, the nearest observation of the same entity.

    ``targets`` holds ``entity`` and ``target_period`` (plus any columns to
    keep); ``observations`` holds ``entity``, ``obs_period`` and the
    ``payload`` columns, already filtered to usable rows.  Every target is
    returned once, with NULL match columns when its entity has no
    observation.  One observation may serve several targets.
    """
    keep = [c for c in targets.columns if c not in (entity,)]
    obs_struct = F.struct(
        F.col(obs_period).cast("int").alias("_p"), *[F.col(c).alias(c) for c in payload]
    )
    obs = observations.select(
        F.col(entity).alias("_e"),
        F.col(obs_period).cast("int").alias("_t"),
        F.lit(0).alias("_kind"),
        obs_struct.alias("_obs"),
    )
    obs_type = obs.schema["_obs"].dataType
    tgt_struct = F.struct(*[F.col(c).alias(c) for c in keep])
    tgt = targets.select(
        F.col(entity).alias("_e"),
        F.col(target_period).cast("int").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(obs_type).alias("_obs"),
        tgt_struct.alias("_tgt"),
    )
    both = obs.unionByName(tgt, allowMissingColumns=True)
    # Observations sort ahead of targets at an equal period in both directions,
    # so a target sees an observation of its own period in both carries.
    up = Window.partitionBy("_e").orderBy(F.col("_t").asc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    down = Window.partitionBy("_e").orderBy(F.col("_t").desc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    both = both.withColumn("_prev", F.last("_obs", ignorenulls=True).over(up)).withColumn(
        "_next", F.last("_obs", ignorenulls=True).over(down)
    )
    res = both.where(F.col("_kind") == 1)
    d_prev = F.col("_t") - F.col("_prev._p")
    d_next = F.col("_next._p") - F.col("_t")
    pick = (
        F.when(F.col("_prev").isNull(), F.col("_next"))
        .when(F.col("_next").isNull(), F.col("_prev"))
        .when(d_prev <= d_next, F.col("_prev"))
        .otherwise(F.col("_next"))
    )
    res = res.withColumn("_m", pick)
    cols = [F.col("_e").alias(entity)]
    cols += [F.col(f"_tgt.{c}").alias(c) for c in keep]
    cols += [
        F.col("_m._p").alias(matched_col),
        F.abs(F.col("_m._p") - F.col("_t")).cast("int").alias(distance_col),
    ]
    cols += [F.col(f"_m.{c}").alias(c) for c in payload]
    return res.select(*cols)
