"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.folders import new_shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    `links` has long columns `a` and `b`.  In every round nodes get a new random
    order, each moves to the first of itself and its neighbours, and links are
    redrawn between the places left.  Whatever the shape of the graph, a round
    removes a share of its nodes, so the number of rounds grows with the logarithm of
    its size.  Each round is written below the session's checkpoint folder, so a
    lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = new_shared_folder(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = written(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links-0")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        k = len(rounds) + 1

        def placed(node: str) -> Column:
            return F.struct(F.xxhash64(F.col(node), F.lit(k)).alias("place"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(placed("b")).alias("near"))
        moves = written(first.select(F.col("a").alias("was"), F.least(placed("a"), "near")["node"].alias("now")), f"moves-{k}")
        ends = [moves.select(F.col("was").alias(end), F.col("now").alias(f"{end}_now")) for end in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").where("a_now != b_now")
        links = written(moved.select(F.least("a_now", "b_now").alias("a"), F.greatest("a_now", "b_now").alias("b")).distinct(), f"links-{k}")
        rounds.append(moves)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last and smallest round back to the first, follow each node to its final place.
    final = rounds[-1]
    for k in range(len(rounds) - 1, 0, -1):
        then = final.select(F.col("was").alias("now"), F.col("now").alias("then"))
        final = written(rounds[k - 1].join(then, "now", "left").select("was", F.coalesce("then", "now").alias("now")), f"final-{k}")
    smallest = final.groupBy("now").agg(F.min("was").alias("component"))
    return final.join(smallest, "now").select(F.col("was").alias("node"), "component")
