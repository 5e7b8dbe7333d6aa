"""The first or last row per key, for tables of wide rows.

``min(struct(order, all columns))`` per key sorts whole rows within each part of
the input, however large that part is.  Here only keys and order columns are
reduced first, and a join then finds the chosen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_rows(df: DataFrame, by: list[str], order: list[str], last: bool = False, also: dict[str, Column] | None = None) -> DataFrame:
    """Per ``by``, the row with the smallest (with ``last``, the largest) ``order``; NULL is a key and an order like any other.

    Rows that tie are compared by their other columns.  ``also`` are aggregates
    over all rows of the key.  Rows are dealt out by key and order, so that a key
    with a large share of them is spread over all tasks.
    """
    pick, also = F.max if last else F.min, also or {}
    # Structs are equal where the same fields are NULL.
    rows = df.withColumns({"_by": F.struct(*by), "_at": F.struct(*order)})
    chosen = rows.groupBy("_by").agg(pick("_at").alias("_at"), *[c.alias(n) for n, c in also.items()])
    rest = [c for c in df.columns if c not in (*by, *order)]
    # Keys look few to the planner, which would else gather them in the driver to broadcast them.
    found = rows.select("_by", "_at", *rest).join(chosen.hint("merge"), ["_by", "_at"])
    one = found.groupBy("_by", "_at").agg(pick(F.struct(*rest)).alias("_row"), *[F.first(n).alias(n) for n in also])
    return one.select("_by.*", "_at.*", "_row.*", *also)
