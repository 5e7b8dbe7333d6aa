"""Scoring runs and monthly exports held against the ones before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.functions.columns import round_half_even, safe_div
from churnscope.operators.cleaning import nan_to_null, parse_total_charges
from churnscope.operators.ordered import in_slices, running_sums


def score_drift(history: DataFrame) -> DataFrame:
    """Per run (model and date): size, mean, AUC, and the largest distance to the model's previous run.

    Scores outside 0 to 1, NULL and NaN are invalid and only counted.  The
    distance is the largest difference between the two runs' shares of scores up
    to a value.  Rows are first counted per distinct score; running counts over
    ranges of scores then give both AUC and distance, so no run is sorted in one task.
    """
    run = ["model", "run_date"]
    p = F.col("probability").cast("double")
    valid = F.coalesce(p.between(0, 1), F.lit(False))
    scores = history.select(*run, F.when(valid, p).alias("p"), "label")
    runs = scores.groupBy(*run).agg(F.count(F.lit(1)).alias("rows"), F.count("p").alias("n"), F.avg("p").alias("mean"))
    by_date = Window.partitionBy("model").orderBy("run_date")
    runs = runs.withColumns({"previous_run": F.lag("run_date").over(by_date), "n_was": F.lag("n").over(by_date),
                             "next_run": F.lead("run_date").over(by_date)}).checkpoint()

    own = scores.where("p is not null").groupBy(*run, "p").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("left"),
        F.count_if(F.col("label") == 0).alias("stayed"))
    none = F.lit(0).cast("long")
    # Each run's counts also stand beside those of the run after it.
    steps = own.join(runs.select(*run, "next_run"), run).select("model", "p", F.inline(F.array(
        F.struct("run_date", "n", none.alias("was"), "left", "stayed"),
        F.struct(F.col("next_run").alias("run_date"), none.alias("n"), F.col("n").alias("was"), none.alias("left"), none.alias("stayed")))))
    steps = steps.where("run_date is not null").groupBy(*run, "p").agg(*[F.sum(c).alias(c) for c in ("n", "was", "left", "stayed")])
    order = [F.col("p")]
    upto = running_sums(in_slices(steps, run, order), run, order,
                        {"n_upto": F.col("n"), "was_upto": F.col("was"), "stayed_upto": F.col("stayed")})
    upto = upto.join(runs.select(*run, F.col("n").alias("n_all"), "n_was"), run)
    gap = F.abs(safe_div("n_upto", "n_all") - safe_div("was_upto", "n_was"))
    # A pair counts two if the one who left scored higher, one if both scored the same.
    won = F.col("left").cast("double") * (2 * F.col("stayed_upto") - F.col("stayed"))
    found = upto.groupBy(*run).agg(F.max(gap).alias("ks"), F.sum(won).alias("won"), F.sum("left").alias("left"), F.sum("stayed").alias("stayed"))
    auc = round_half_even(100 * safe_div("won", 2 * F.col("left").cast("double") * F.col("stayed")))
    out = runs.join(found.withColumn("auc", auc), run, "left")
    change = round_half_even(F.col("auc") - F.lag("auc").over(by_date))
    return out.select("model", "run_date", "previous_run", "rows", (F.col("rows") - F.col("n")).alias("invalid_rows"),
                      round_half_even("mean", 4).alias("mean_probability"), "auc", change.alias("auc_change"),
                      round_half_even("ks", 4).alias("ks"))


def export_drift(extract: DataFrame) -> DataFrame:
    """Per month and column: nulls, values never seen before, and the shift against the previous month with rows.

    For text, the shift is the share of rows that would have to change their
    value; for numbers, the largest difference between the shares of values up
    to some number.  Rows are counted per distinct value before anything else,
    and running counts over ranges of numbers spread one column over many tasks.
    """
    numbers = {"tenure": F.col("tenure").cast("double"), "MonthlyCharges": nan_to_null(F.col("MonthlyCharges").cast("double")),
               "TotalCharges": parse_total_charges(F.col("TotalCharges"))}
    none = F.lit(None)
    entries = [F.struct(F.lit(c).alias("column"), numbers.get(c, none).cast("double").alias("number"),
                        (none if c in numbers else F.col(c)).cast("string").alias("text")) for c in presets.SUBSCRIBER_COLUMNS if c != presets.KEY]
    counts = extract.select(F.trunc("extracted_at", "month").alias("month"), F.inline(F.array(*entries))) \
        .groupBy("month", "column", "number", "text").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    is_null = F.col("number").isNull() & F.col("text").isNull()
    by_month = Window.partitionBy("column").orderBy("month")
    months = counts.groupBy("month", "column").agg(F.sum("n").alias("rows"), F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("nulls"))
    months = months.withColumn("filled", F.col("rows") - F.col("nulls"))
    months = months.withColumns({"filled_was": F.lag("filled").over(by_month), "before": F.lag("month").over(by_month), "next": F.lead("month").over(by_month)})

    zero = F.lit(0).cast("long")
    # Each month's counts also stand beside those of the month after it.
    pairs = counts.where(~is_null).join(months.select("month", "column", "next"), ["month", "column"]).select("column", "number", "text", F.inline(F.array(
        F.struct("month", "n", zero.alias("was")), F.struct(F.col("next").alias("month"), zero.alias("n"), F.col("n").alias("was")))))
    pairs = pairs.where("month is not null").groupBy("month", "column", "number", "text").agg(F.sum("n").alias("n"), F.sum("was").alias("was"))
    sizes = months.select("month", "column", "filled", "filled_was")

    def gap(now: str, was: str):
        return F.abs(safe_div(now, "filled") - safe_div(was, "filled_was"))

    texts = pairs.where("text is not null").join(sizes, ["month", "column"]).groupBy("month", "column").agg((F.sum(gap("n", "was")) / 2).alias("shift"))
    run, order = ["column", "month"], [F.col("number")]
    upto = running_sums(in_slices(pairs.where("number is not null"), run, order), run, order, {"n_upto": F.col("n"), "was_upto": F.col("was")})
    moved = texts.unionByName(upto.join(sizes, run).groupBy("month", "column").agg(F.max(gap("n_upto", "was_upto")).alias("shift")))
    new = counts.where("text is not null").groupBy("column", "text").agg(F.min("month").alias("month")).groupBy("month", "column").agg(F.count(F.lit(1)).alias("new"))
    out = months.join(moved, ["month", "column"], "left").join(new, ["month", "column"], "left")
    can_be_new = F.col("before").isNotNull() & ~F.col("column").isin(*numbers)
    return out.select("month", "column", "rows", (100 * F.col("nulls") / F.col("rows")).alias("null_pct"),
                      F.when(can_be_new, F.coalesce("new", zero)).alias("new_values"), "shift")
