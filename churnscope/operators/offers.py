"""Which missing add-on service to offer to each active subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.functions.columns import churn_flag

PEERS = ["Contract", "InternetService", "TenureBucket"]
#: Reductions in churn closer than this, in percentage points, count as equal.
TIE = 1e-6


def addon_offers(df: DataFrame, services: list[str] | None = None, least_peers: int = 30) -> DataFrame:
    """The missing add-on that goes with the largest drop in churn among comparable subscribers.

    An add-on qualifies if at least ``least_peers`` peers have it, as many lack
    it, and fewer of those who have it left.  Ties go to the first in
    ``services``.  Peers are counted in one aggregate, so large groups of them
    cost no more than small ones.  Offer and reduction are NULL if none qualifies.
    """
    services = services or presets.ADDON_SERVICES
    y = churn_flag()
    sides = [(F.col(s) == v, f"{side}{i}") for i, s in enumerate(services) for side, v in (("with", "Yes"), ("without", "No"))]
    peers = df.groupBy(*PEERS).agg(*[F.count_if(has).alias(f"n_{name}") for has, name in sides],
                                   *[F.avg(F.when(has, y)).alias(f"rate_{name}") for has, name in sides])

    def drop(i: int):
        enough = F.least(f"n_with{i}", f"n_without{i}") >= least_peers
        reduction = 100 * (F.col(f"rate_without{i}") - F.col(f"rate_with{i}"))
        return F.when(enough & (reduction > TIE), reduction)

    drops = peers.select(*[F.col(c).alias(f"_{c}") for c in PEERS], F.array(*[drop(i) for i in range(len(services))]).alias("_drops"))
    active = df.where(y == 0).select("customerID", *PEERS, F.array(*[F.coalesce(F.col(s) == "No", F.lit(False)) for s in services]).alias("_lacks"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PEERS]
    open_ = active.where(F.array_contains("_lacks", True)).join(F.broadcast(drops), same).select("customerID", F.array_compact(F.array(*[
        F.when(F.get("_lacks", F.lit(i)) & F.get("_drops", F.lit(i)).isNotNull(), F.struct(F.lit(s).alias("offer"), F.get("_drops", F.lit(i)).alias("reduction")))
        for i, s in enumerate(services)])).alias("_open"))
    best = F.array_max(F.transform("_open", lambda o: o["reduction"]))
    chosen = open_.withColumn("_best", best).select("customerID", F.get(F.filter("_open", lambda o: o["reduction"] >= F.col("_best") - TIE), F.lit(0)).alias("_o"))
    return chosen.select("customerID", "_o.offer", "_o.reduction")
