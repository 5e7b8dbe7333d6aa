"""Exact, linearly interpolated quantiles without holding a group's values in one task.

Spark's ``percentile`` merges every distinct value of a group into one
in-memory map, which does not survive a continuous column of a very large
table.  Here a sketch first brackets each wanted rank.  A second scan counts
the values below the bracket and keeps only those inside it, about
``6 / accuracy`` of the group; the wanted ranks are read off these.

The result equals ``percentile`` (and numpy's default quantile).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 20_000


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                    accuracy: int = ACCURACY) -> DataFrame:
    """One row per group with ``q``: array of the interpolated quantiles at ``probs`` and ``n`` values.

    NULL and NaN values are ignored; a group without values gets no row.  The
    plan is lazy and the same for tables of every size.  The sketch is off by at
    most ``1 / accuracy`` of the group's ranks; a bracket reaches three times as
    far to both sides, and holds the whole group where that has no more than
    ``accuracy`` values.  The brackets of all groups are sent to every task, so
    groups may be of any size but not millions in number.
    """
    by = list(by or [])
    v = F.col(value).cast("double")
    vals = df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan(F.col("_v")))
    reach = 3.0 / accuracy
    edges = [min(max(p + side * reach, 0.0), 1.0) for p in probs for side in (-1, 1)]
    groups = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                                   F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    small = F.col("_n") <= accuracy
    brackets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.lit(True) if p <= reach else small
        hi = F.lit(True) if p >= 1 - reach else small
        brackets.append(F.struct(
            F.lit(i).alias("_i"), F.floor(pos).alias("_rank"), (pos - F.floor(pos)).alias("_frac"),
            F.when(lo, F.col("_lo")).otherwise(F.col("_edges")[2 * i]).alias("_from"),
            F.when(hi, F.col("_hi")).otherwise(F.col("_edges")[2 * i + 1]).alias("_to")))
    groups = groups.select(*by, "_n", F.array(*brackets).alias("_b"))

    # Per bracket, values below it count together under NULL, values above it not at all.
    near = _join(vals, groups, by).select(*by, "_n", "_v", F.explode(F.filter("_b", lambda b: F.col("_v") <= b["_to"])).alias("_b"))
    near = near.select(*by, "_n", "_b._i", "_b._rank", "_b._frac", F.when(F.col("_v") >= F.col("_b._from"), F.col("_v")).alias("_v"))
    counts = near.groupBy(*by, "_n", "_i", "_rank", "_frac", "_v").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*by, "_i").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_c").over(upto)).where(F.col("_v").isNotNull())
    at = counts.groupBy(*by, "_n", "_i", "_frac").agg(
        F.min(F.when(F.col("_cum") > F.col("_rank"), F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_cum") > F.col("_rank") + 1, F.col("_v"))).alias("_z"))
    q = F.when(F.col("_frac") > 0, F.col("_a") + F.col("_frac") * (F.col("_z") - F.col("_a"))).otherwise(F.col("_a"))
    packed = at.groupBy(*by, F.col("_n").alias("n")).agg(F.sort_array(F.collect_list(F.struct("_i", q.alias("_q")))).alias("_qs"))
    return packed.select(*by, F.transform("_qs", lambda s: s["_q"]).alias("q"), "n")


def _join(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Attach per-group values (one row per group); without groups the single row is a scalar subquery."""
    if by:
        # Unpivoted values look small to the planner, which would else gather them in the driver to broadcast them.
        return left.join(F.broadcast(right), by)
    packed = right.select(F.struct(*right.columns).alias("_g")).scalar()
    return left.withColumn("_g", packed).select("*", *[F.col(f"_g.{c}").alias(c) for c in right.columns]).drop("_g")
