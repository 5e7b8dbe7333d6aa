"""Search for the combinations of subscriber attributes that churn most."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.functions.columns import churn_flag, pct, round_half_even

PATTERN_FACTORS = presets.CATEGORICAL_FACTORS + ["TenureBucket", "RevenueSegment"]


def _higher(left: str, right: str) -> Column:
    """Whether the left group's churn rate is above the right one's, by whole numbers."""
    def exact(c: str) -> Column:
        return F.col(c).cast("decimal(19,0)")

    return exact(f"{left}.churned") * exact(f"{right}.rows") > exact(f"{right}.churned") * exact(f"{left}.rows")


def churn_patterns(df: DataFrame, factors: list[str] | None = None, longest: int = 3, least_share: float = 0.01) -> DataFrame:
    """Patterns (conditions ``factor=value`` on different factors) that churn more than all their parts.

    A pattern has at least ``least_share`` of all rows as members, and its churn
    rate is above the overall rate and above that of each pattern with one
    condition less.  Patterns grow by one condition per pass: only those whose
    shorter patterns all have enough members are counted.  No more than
    ``factors / least_share`` conditions can have enough members, so their
    numbers fit into every task.
    """
    factors = factors or PATTERN_FACTORS
    columns = [F.col(c).cast("string") for c in factors]
    rows = df.groupBy(F.array(*columns).alias("values")).agg(F.count(F.lit(1)).alias("rows"), F.sum(churn_flag()).alias("churned"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    total = rows.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("churned"), F.lit(0)).alias("churned"))
    n = total.first()["rows"]

    def counted(patterns: DataFrame) -> DataFrame:
        """(pattern, of): members and churned members of each pattern that has enough."""
        sums = patterns.groupBy("pattern").agg(F.sum("rows").alias("rows"), F.sum("churned").alias("churned"))
        return sums.where(F.col("rows") >= least_share * n).select("pattern", F.struct("rows", "churned").alias("of"))

    # Conditions are numbered in the order of factors, so a sorted pattern lists them in that order.
    single = counted(rows.select("rows", "churned", F.posexplode("values")).where("col is not null")
                     .select("rows", "churned", F.struct("pos", "col").alias("pattern")))
    conditions = [r["pattern"] for r in single.select("pattern").orderBy("pattern").collect()]
    number = {(c["pos"], c["col"]): i for i, c in enumerate(conditions)}
    known = df.sparkSession.createDataFrame([(p, v, i) for (p, v), i in number.items()], "pos int, col string, id int")
    coded = rows.select("rows", "churned", "row", F.posexplode("values")) \
        .join(F.broadcast(known), ["pos", "col"]).groupBy("row", "rows", "churned").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    coded = coded.groupBy("ids").agg(F.sum("rows").alias("rows"), F.sum("churned").alias("churned")).checkpoint()

    def above(patterns: DataFrame, whole: DataFrame) -> DataFrame:
        one = F.broadcast(whole.select(F.struct("rows", "churned").alias("all")))
        return patterns.crossJoin(one).where(_higher("of", "all")).select("pattern", "of")

    level = counted(coded.select("rows", "churned", F.explode(F.transform("ids", lambda i: F.array(i))).alias("pattern"))).checkpoint()
    found = [above(level, total)]
    together = np.triu(np.ones((len(conditions), len(conditions)), bool), 1)
    for length in range(2, longest + 1):
        longer = counted(_grown(coded, length, together)).checkpoint()
        if length == 2:
            together = np.zeros_like(together)
            for r in longer.select("pattern").collect():
                together[tuple(r["pattern"])] = True
        parts = longer.select("pattern", "of", F.explode(F.transform("pattern", lambda x: F.array_remove("pattern", x))).alias("part"))
        parts = parts.join(level.select(F.col("pattern").alias("part"), F.col("of").alias("less")), "part")
        best = parts.groupBy("pattern", "of").agg(F.bool_and(_higher("of", "less")).alias("best")).where("best")
        found.append(above(best, total))
        level = longer
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    names = F.array(*[F.lit(f"{factors[c['pos']]}={c['col']}") for c in conditions]) if conditions else F.array().cast("array<string>")
    overall = total.select(F.col("churned") / F.col("rows")).scalar()
    rate = F.col("of.churned") / F.col("of.rows")
    return every.select(F.array_join(F.transform("pattern", lambda i: F.get(names, i)), " AND ").alias("pattern"),
                        F.size("pattern").alias("conditions"), F.col("of.rows").alias("rows"), F.col("of.churned").alias("churned"),
                        pct(rate).alias("churn_pct"), round_half_even(rate / overall).alias("index"))


def _grown(coded: DataFrame, length: int, together: np.ndarray) -> DataFrame:
    """(pattern, rows, churned) per task for patterns of ``length`` conditions, each two of which may stand ``together``.

    Rows become a table of zeros and ones per condition.  Its product with
    itself counts all pairs at once; for longer patterns, this is done among the
    rows that meet the first conditions.
    """
    n = len(together)

    def add(sums: dict, first: tuple, held: np.ndarray, weights: np.ndarray, others: np.ndarray) -> None:
        if len(others) < length - len(first) or not len(held):
            return
        if length - len(first) == 2:
            part = held[:, others]
            counts = np.stack([(part * w[:, None]).T @ part for w in weights])
            sums[first] = (others, sums[first][1] + counts if first in sums else counts)
            return
        for i in others:
            meet = held[:, i] > 0
            add(sums, (*first, int(i)), held[meet], weights[:, meet], others[together[i, others]])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            ids = batch["ids"]
            held = np.zeros((len(batch), n))
            held[ids.value_parent_indices().to_numpy(), ids.flatten().to_numpy()] = 1
            weights = np.stack([batch[c].to_numpy().astype(float) for c in ("rows", "churned")])
            add(sums, (), held, weights, np.arange(n))
        for first, (others, counts) in sums.items():
            a, b = np.nonzero((counts[0] > 0) & together[np.ix_(others, others)])
            patterns = [[*first, int(x), int(y)] for x, y in zip(others[a], others[b])]
            yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.list_(pa.int32())), *[pa.array(c[a, b].astype(np.int64)) for c in counts]],
                                             ["pattern", "rows", "churned"])

    return coded.select("ids", "rows", "churned").mapInArrow(count, "pattern array<int>, rows long, churned long")
