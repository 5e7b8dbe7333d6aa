"""What the export tells about subscribers over time: their history and the monthly revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.functions.columns import round_half_even
from churnscope.operators.cleaning import nan_to_null
from churnscope.operators.ordered import SLICE, add_from_earlier, from_earlier_slices, in_slices, running_sums

TRACKED = ["Contract", "InternetService", "PaymentMethod", "MonthlyCharges", "Churn"]


def subscriber_history(extract: DataFrame, tracked: list[str] | None = None, key: str = presets.KEY) -> DataFrame:
    """One row per subscriber and version: a longest run of consecutive records with equal tracked values.

    Records are taken in order of ``extracted_at``, ties by ``row_id``, so a late
    record takes its place in time.  NULL equals NULL, and values count verbatim.
    A version is valid until the next one begins.  Runs are found in slices of a
    subscriber's records and joined where slices meet, so a placeholder key with
    a large share of all rows is spread over many tasks.
    """
    tracked = tracked or TRACKED
    double = {f.name for f in extract.schema if f.dataType.typeName() == "double"}
    state = F.struct(*[(nan_to_null(F.col(c)) if c in double else F.col(c)).alias(c) for c in tracked])
    rows = extract.where(F.col(key).isNotNull()).select(key, "extracted_at", "row_id", state.alias("_state"))
    order = [F.col("extracted_at"), F.col("row_id")]
    sliced = in_slices(rows, [key], order)

    last = sliced.groupBy(SLICE, key).agg(F.max_by("_state", F.struct(*order)).alias("_last"))
    rows = add_from_earlier(sliced, from_earlier_slices(last, [key], {"_left": F.last("_last")}), [key])
    in_slice = Window.partitionBy(SLICE, key).orderBy(*order)
    before = F.coalesce(F.lag("_state").over(in_slice), F.col("_left"))
    rows = rows.withColumn("_starts", (before.isNull() | ~before.eqNullSafe(F.col("_state"))).cast("int")).drop("_left")

    runs = running_sums(rows, [key], order, {"version": F.col("_starts")}).groupBy(key, "version").agg(
        F.min("extracted_at").alias("valid_from"), F.first("_state").alias("_state"), F.count(F.lit(1)).alias("records"))
    runs = runs.checkpoint()
    following = runs.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return runs.join(following, [key, "version"], "left").select(
        key, "version", "valid_from", "valid_to", *[F.col(f"_state.{c}").alias(c) for c in tracked], "records")


def monthly_revenue_bridge(extract: DataFrame, key: str = presets.KEY) -> DataFrame:
    """Opening and closing recurring revenue per month, and what changed in between.

    A subscriber's state at a month's end is its latest record up to then, late
    records by their own time.  Only months in which a subscriber was exported
    can change its state, so each contributes those alone, at most one row per
    month, combined before the shuffle; months without a change carry on.
    """
    charge = F.col("MonthlyCharges").cast("double")
    usable = charge.isNotNull() & ~F.isnan(charge) & (F.abs(charge) < float("inf"))
    rows = extract.where(F.col(key).isNotNull()).select(
        key, F.trunc("extracted_at", "month").alias("month"), "extracted_at", "row_id",
        (~F.col("Churn").eqNullSafe("Yes")).alias("active"), F.when(usable, charge).otherwise(0.0).alias("charge"))
    ends = rows.groupBy(key, "month").agg(F.max(F.struct("extracted_at", "row_id", "active", "charge")).alias("now"))
    was = F.lag("now").over(Window.partitionBy(key).orderBy("month"))
    ends = ends.select("month", F.col("now.active").alias("on"), F.col("now.charge").alias("charge"),
                       was["active"].alias("was_on"), was["charge"].alias("was_charge"))
    on, up = F.col("on"), F.col("charge") - F.col("was_charge")
    known, was_on = F.col("was_on").isNotNull(), F.coalesce("was_on", F.lit(False))

    def total(condition, amount):
        return F.sum(F.when(condition, amount).otherwise(0.0))

    changes = ends.groupBy("month").agg(
        total(on & ~known, F.col("charge")).alias("new_revenue"),
        total(on & known & ~was_on, F.col("charge")).alias("won_back"),
        total(on & was_on & (up > 0), up).alias("expansion"),
        total(on & was_on & (up < 0), -up).alias("contraction"),
        total(~on & was_on, F.col("was_charge")).alias("lost"),
        F.sum(on.cast("long") - was_on.cast("long")).alias("more"))
    parts = ["new_revenue", "won_back", "expansion", "contraction", "lost"]
    span = changes.agg(F.min("month").alias("a"), F.max("month").alias("z")).where("a is not null")
    months = span.select(F.explode(F.sequence("a", "z", F.expr("interval 1 month"))).alias("month"))
    # A row per calendar month from here on.
    every = months.join(changes, "month", "left").fillna(0)
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("new_revenue") + F.col("won_back") + F.col("expansion") - F.col("contraction") - F.col("lost")
    every = every.withColumns({"closing": F.sum(net).over(upto), "active_subscribers": F.sum("more").over(upto)})
    opening = F.lag("closing", 1, 0.0).over(Window.orderBy("month"))
    return every.select("month", round_half_even(opening).alias("opening"), *[round_half_even(c).alias(c) for c in parts],
                        round_half_even("closing").alias("closing"), "active_subscribers")
