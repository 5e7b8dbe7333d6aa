"""Churn breakdowns: counts, churn rate and means per value of one dimension.

All breakdowns aggregate with Spark's two-phase hash aggregate, so a
dimension value holding a large share of the rows is pre-combined on every
map task.  Cross-group figures (ratios between groups, gaps) are computed on
the handful of aggregated rows, never on subscriber rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.functions.columns import churn_flag, pct, round_half_even, safe_div

Y = "_y"


def with_label(df: DataFrame) -> DataFrame:
    """Add the 0/1 churn label used by every breakdown."""
    return df.withColumn(Y, churn_flag())


def churn_by(df: DataFrame, dim: str, measures: dict[str, Column] | None = None) -> DataFrame:
    """Per non-null value of ``dim``: total rows, churned rows, churn rate (a fraction) and ``measures``."""
    measures = measures or {}
    base = [F.count(F.lit(1)).alias("total"), F.sum(Y).cast("long").alias("churned"),
            F.avg(Y).alias("churn_rate")]
    extra = [expr.alias(name) for name, expr in measures.items()]
    return with_label(df).filter(F.col(dim).isNotNull()).groupBy(dim).agg(*base, *extra)


def _over_all() -> Window:
    # The window runs over a handful of already aggregated rows.
    return Window.partitionBy()


def churn_by_contract(df: DataFrame) -> DataFrame:
    g = churn_by(df, "Contract", {"mean_monthly": F.avg("MonthlyCharges"), "mean_tenure": F.avg("tenure")})
    lo = F.min("churn_rate").over(_over_all())
    hi = F.max("churn_rate").over(_over_all())
    return g.withColumn("rate_ratio", F.when(lo != 0, hi / lo))


def churn_by_payment(df: DataFrame) -> DataFrame:
    return churn_by(df, "PaymentMethod", {"mean_monthly": F.avg("MonthlyCharges")})


def churn_by_internet(df: DataFrame) -> DataFrame:
    return churn_by(df, "InternetService", {"mean_monthly": F.avg("MonthlyCharges")})


def churn_by_gender(df: DataFrame) -> DataFrame:
    g = churn_by(df, "gender")
    gap = F.lit(100.0) * (F.max("churn_rate").over(_over_all()) - F.min("churn_rate").over(_over_all()))
    return g.withColumn("gap_points", gap)


def churn_by_senior(df: DataFrame) -> DataFrame:
    g = churn_by(df, "SeniorCitizen", {"mean_monthly": F.avg("MonthlyCharges")})
    yes = F.coalesce(F.max(F.when(F.col("SeniorCitizen") == "Yes", F.col("churn_rate"))).over(_over_all()), F.lit(0.0))
    no = F.coalesce(F.max(F.when(F.col("SeniorCitizen") == "No", F.col("churn_rate"))).over(_over_all()), F.lit(0.0))
    return g.withColumn("relative_risk", F.when(no != 0, yes / no))


def churn_by_tenure(df: DataFrame) -> DataFrame:
    return churn_by(df, "tenure")


def churn_by_tenure_bucket(df: DataFrame) -> DataFrame:
    return churn_by(df, "TenureBucket", {"mean_monthly": F.avg("MonthlyCharges")})


def churn_by_risk(df: DataFrame) -> DataFrame:
    return churn_by(df, "RiskCategory", {"mean_monthly": F.avg("MonthlyCharges"), "mean_tenure": F.avg("tenure"),
                                         "mean_health": F.avg("CustomerHealthIndex")})


def churn_by_revenue_segment(df: DataFrame) -> DataFrame:
    return churn_by(df, "RevenueSegment", {"mean_monthly": F.avg("MonthlyCharges"),
                                           "monthly_revenue": F.sum("MonthlyCharges")})


def churn_by_loyalty_segment(df: DataFrame) -> DataFrame:
    return churn_by(df, "LoyaltySegment", {"mean_monthly": F.avg("MonthlyCharges"), "mean_tenure": F.avg("tenure"),
                                           "mean_clv": F.avg("CLV_Estimate")})


def band_labels(edges: list) -> list[str]:
    return [f"{lo:g}-{hi:g}" for lo, hi in zip(edges[:-1], edges[1:])]


def churn_by_band(df: DataFrame, col: str, edges: list, mean_name: str) -> DataFrame:
    """Churn per fixed band lo < x <= hi (the first band also holds lo); every band is returned.

    One global aggregate holds conditional counts for every band, so empty
    bands come out as zero without a join against a band list.
    """
    x = F.col(col)
    labelled = with_label(df)
    structs = []
    aggs = []
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        inside = (x > lo) & (x <= hi) if i > 0 else (x >= lo) & (x <= hi)
        aggs += [F.count_if(inside).alias(f"t{i}"), F.sum(F.when(inside, F.col(Y))).alias(f"c{i}"),
                 F.avg(F.when(inside, x)).alias(f"m{i}")]
    one = labelled.agg(*aggs)
    for i, label in enumerate(band_labels(edges)):
        total = F.col(f"t{i}").cast("long")
        churned = F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long")
        structs.append(F.struct(
            F.lit(label).alias("band"), F.lit(i + 1).alias("band_order"), total.alias("total"),
            churned.alias("churned"), (total - churned).alias("active"),
            safe_div(churned, total).alias("churn_rate"), F.col(f"m{i}").alias(mean_name)))
    return one.select(F.inline(F.array(*structs)))


def churn_by_monthly_charge_band(df: DataFrame, edges: list | None = None) -> DataFrame:
    return churn_by_band(df, "MonthlyCharges", edges or presets.MONTHLY_CHARGE_EDGES, "mean_monthly")


def churn_by_total_charge_band(df: DataFrame, edges: list | None = None) -> DataFrame:
    return churn_by_band(df, "TotalCharges", edges or presets.TOTAL_CHARGE_EDGES, "mean_total")


def lifecycle_churn(df: DataFrame) -> DataFrame:
    """Churn rate in the early (<= 6), mid (7 to 24) and late (> 48) tenure phases."""
    t = F.col("tenure")
    phases = [("early", t <= 6), ("mid", (t >= 7) & (t <= 24)), ("late", t > 48)]
    one = with_label(df).agg(*[F.count_if(p).alias(f"n_{n}") for n, p in phases],
                             *[F.avg(F.when(p, F.col(Y))).alias(f"r_{n}") for n, p in phases])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("phase"), F.col(f"n_{n}").cast("long").alias("rows"), F.col(f"r_{n}").alias("churn_rate"))
        for n, _ in phases])))


def charges_by_outcome(df: DataFrame) -> DataFrame:
    """Mean monthly and total charges of churned and of active subscribers (both rows always)."""
    y = F.col(Y)
    outcomes = [("churned", y == 1), ("active", y == 0)]
    one = with_label(df).agg(*[F.count_if(p).alias(f"n_{n}") for n, p in outcomes],
                             *[F.avg(F.when(p, F.col("MonthlyCharges"))).alias(f"m_{n}") for n, p in outcomes],
                             *[F.avg(F.when(p, F.col("TotalCharges"))).alias(f"t_{n}") for n, p in outcomes])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("outcome"), F.col(f"n_{n}").cast("long").alias("rows"),
                 F.col(f"m_{n}").alias("mean_monthly"), F.col(f"t_{n}").alias("mean_total"))
        for n, _ in outcomes])))


def portfolio_summary(df: DataFrame) -> DataFrame:
    y = F.col(Y)
    one = with_label(df).agg(
        F.count(F.lit(1)).alias("total"), F.sum(y).cast("long").alias("churned"),
        F.avg("MonthlyCharges").alias("mm"), F.avg("tenure").alias("mt"),
        F.sum("TotalCharges").alias("st"), F.sum(F.when(y == 1, F.col("MonthlyCharges"))).alias("cm"))
    churned = F.coalesce(F.col("churned"), F.lit(0)).cast("long")
    return one.select(
        F.col("total").cast("long").alias("total"), churned.alias("churned"),
        (F.col("total") - churned).cast("long").alias("active"),
        pct(safe_div(churned, F.col("total"))).alias("churn_pct"),
        round_half_even(F.col("mm")).alias("mean_monthly"), round_half_even(F.col("mt")).alias("mean_tenure"),
        round_half_even(F.coalesce(F.col("st"), F.lit(0.0))).alias("sum_total"),
        round_half_even(F.coalesce(F.col("cm"), F.lit(0.0))).alias("churned_monthly"))


def value_distribution(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count and percentage share of each non-null value of each column in ``cols``."""
    tagged = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("cv"))
    counts = tagged.select("cv.*").filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("column"))
    return counts.withColumn("pct", pct(share))


def churn_distribution(df: DataFrame) -> DataFrame:
    return value_distribution(df, ["Churn", "RiskCategory"])
