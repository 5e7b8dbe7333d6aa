"""Shards that all have the same mixture of sources.

Rows are shuffled within their source by a seeded hash.  A row's place is its
rank there divided by the source's size; sorted by place, every stretch of the
corpus holds the sources in proportion, so equal cuts give equal mixtures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 50_000


def _ranked(rows: DataFrame, group: list[str], part: str, order: list[str]) -> DataFrame:
    """Add `rank`, from 0 within each group, and the group's `size`.

    `part` splits a group into parts of bounded size that follow each other in
    `order`; only the rows of one part are sorted together, and the counts of
    the earlier parts are added.
    """
    counts = rows.groupBy(*group, part).count()
    before = Window.partitionBy(*group).orderBy(part)
    offsets = counts.select(
        *(F.col(c).alias(f"_{c}") for c in [*group, part]),
        (F.sum("count").over(before) - F.col("count")).alias("_before"),
        F.sum("count").over(Window.partitionBy(*group)).alias("size"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, part]]
    within = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order))
    ranked = rows.withColumn("_within", within).join(offsets, same)
    return ranked.withColumn("rank", F.col("_before") + F.col("_within") - 1).drop("_before", "_within", *(f"_{c}" for c in [*group, part]))


def shard_in_proportion(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", source_col: str = "source", seed: int = 17) -> DataFrame:
    """The rows with two more columns, `shard` and `slot`; any that had these names are replaced.

    Row counts of shards differ by at most one, and slots run from 0 without
    gaps.  Within a shard each source has its share of the corpus, give or take
    a row or two.  Rows without a source form a source of their own.  Rows that
    share an id keep an order among themselves that only matters to them.
    """
    n = docs.count()
    parts = n // ROWS_PER_PART + 1
    shuffled = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot"))).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), id_col).alias("mark"))
    shuffled = shuffled.withColumn("part", F.pmod(F.shiftrightunsigned("mark", 20), F.lit(parts))).withColumn("all", F.lit(0))
    ranked = _ranked(shuffled, ["source"], "part", ["mark", "id"]).withColumn("place", (F.col("rank") + 0.5) / F.col("size"))
    ranked = ranked.drop("rank", "size", "part").withColumn("part", F.floor(F.col("place") * parts))
    placed = _ranked(ranked, ["all"], "part", ["place", F.xxhash64(F.lit(seed), "source"), "source", "mark", "id"])
    # the first rank of a shard is the smallest with rank * shards >= shard * n
    shard = F.expr(f"(rank * {shards}) div {max(n, 1)}")
    first = F.expr(f"(shard * {n} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))
