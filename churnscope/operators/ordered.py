"""Order within groups of any size, without one task per group.

A window over a group puts all its rows into one task, which a key that holds
a large share of the table does not survive.  Here rows are dealt by ranges of
(group, order), so a large group lies in many consecutive slices.  Windows run
inside slices, and what earlier slices of the same group hold is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def in_slices(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """The rows with a number of their slice: consecutive slices hold consecutive ranges of (by, order).

    ``order`` must tell rows of a group apart.  Ranges come from a sample, so
    the dealt rows are written to the checkpoint folder once and not dealt again
    for every use.  There are at most ``spark.sql.shuffle.partitions`` slices.
    """
    ranged = df.repartitionByRange(*[F.col(c) for c in by], *order)
    return ranged.withColumn(SLICE, F.spark_partition_id()).checkpoint()


def from_earlier_slices(totals: DataFrame, by: list[str], carried: dict[str, Column]) -> DataFrame:
    """What earlier slices of a group hand over to a later one: (slice, by, carried columns).

    ``totals`` has one row per group and slice; ``carried`` are aggregates of it,
    taken over all earlier slices of the group.  At most one group of each slice
    began before it, so the result has no more rows than there are slices.
    """
    before = Window.partitionBy(*by).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    columns = {name: c.over(before) for name, c in carried.items()}
    began = F.count(F.lit(1)).over(before)
    return totals.select(SLICE, *by, began.alias("_began"), *[c.alias(n) for n, c in columns.items()]) \
        .where("_began > 0").drop("_began")


def add_from_earlier(sliced: DataFrame, earlier: DataFrame, by: list[str]) -> DataFrame:
    """Attach the columns of ``from_earlier_slices``; NULL where a group begins in the slice."""
    names = [c for c in earlier.columns if c not in (SLICE, *by)]
    right = earlier.select(F.col(SLICE).alias("_s"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], *names)
    same = F.col(SLICE) == F.col("_s")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    return sliced.join(F.broadcast(right), same, "left").select(*sliced.columns, *names)


def running_sums(sliced: DataFrame, by: list[str], order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Rows of ``in_slices`` with, for each name, the sum over the group up to and including the row.

    Sums must be of whole numbers, so that they don't depend on the order of addition.
    """
    rows = sliced.withColumns({f"_own_{n}": c.cast("long") for n, c in sums.items()})
    totals = rows.groupBy(SLICE, *by).agg(*[F.sum(f"_own_{n}").alias(f"_own_{n}") for n in sums])
    earlier = from_earlier_slices(totals, by, {f"_before_{n}": F.sum(f"_own_{n}") for n in sums})
    upto = Window.partitionBy(SLICE, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({n: F.sum(f"_own_{n}").over(upto) for n in sums})
    rows = add_from_earlier(rows, earlier, by)
    return rows.select(*sliced.columns, *[(F.col(n) + F.coalesce(f"_before_{n}", F.lit(0))).alias(n) for n in sums])
