"""Churn drivers: association of each factor with churn, lifts, spreads, personas and revenue impact.

Categorical factors are unpivoted once into (factor, value) pairs and counted
in one grouped aggregate, which lifts, tests and spreads share; numeric factors
are reduced with one wide aggregate of co-moments.  All ranking and test arithmetic then runs on the
few dozen aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.functions.columns import churn_flag, pct, round_half_even, safe_div
from churnscope.functions.rules import Rule, membership, rule_column
from churnscope.functions.stats import chi2_sf, pearson_p_value
from churnscope.operators.quantiles import exact_quantiles


def _position(names: list[str], col):
    return F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])[col]


def point_biserial(df: DataFrame, factors: list[str] | None = None) -> DataFrame:
    """Pearson r of each numeric factor with churn over its non-null rows, with a two-sided t-test p-value."""
    factors = factors or presets.NUMERIC_FACTORS
    y = churn_flag().cast("double")
    aggs = []
    for i, f in enumerate(factors):
        x = F.col(f).cast("double")
        x = F.when(~F.isnan(x), x)
        yy = F.when(x.isNotNull(), y)
        aggs += [F.count(x).alias(f"n{i}"), F.covar_samp(x, yy).alias(f"c{i}"),
                 F.stddev_samp(x).alias(f"sx{i}"), F.stddev_samp(yy).alias(f"sy{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(factors):
        r = F.try_divide(F.col(f"c{i}"), F.col(f"sx{i}") * F.col(f"sy{i}"))
        rows.append(F.struct(F.lit(f).alias("factor"), F.col(f"n{i}").alias("n"), r.alias("r_raw")))
    long = one.select(F.inline(F.array(*rows))).filter(F.col("n") > 2)
    r = F.col("r_raw")
    p = pearson_p_value(r, F.col("n"))
    return long.select(
        "factor", round_half_even(r, 4).alias("r"), round_half_even(F.abs(r), 4).alias("abs_r"),
        p.alias("p_value"), F.coalesce(p < 0.05, F.lit(False)).alias("significant"),
        F.when(r > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"))


def factor_counts(df: DataFrame, factors: list[str] | None = None) -> DataFrame:
    """Rows and churned rows per value of every categorical factor, null values included.

    All questions about categorical factors are answered from these few rows,
    so the subscribers are read once for all of them.
    """
    factors = factors or presets.CATEGORICAL_FACTORS
    entries = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in factors])
    long = df.select(churn_flag().alias("_y"), F.inline(entries))
    return long.groupBy("factor", "value").agg(F.count(F.lit(1)).alias("rows"), F.sum("_y").alias("churned"))


def category_lift(counts: DataFrame) -> DataFrame:
    """Rows, churned, churn percentage and lift against the overall rate for every factor value."""
    whole = Window.partitionBy("factor")
    overall = F.sum("churned").over(whole) / F.sum("rows").over(whole)
    c = counts.withColumn("_overall", overall).filter(F.col("value").isNotNull())
    rate = F.col("churned") / F.col("rows")
    lift = F.when(F.col("_overall") > 0, round_half_even(rate / F.col("_overall"))).otherwise(F.lit(0.0))
    return c.select("factor", "value", "rows", "churned", pct(rate).alias("churn_pct"), lift.alias("lift"))


def contingency_counts(counts: DataFrame) -> DataFrame:
    """Value-by-outcome counts per factor, zero cells included."""
    return counts.filter(F.col("value").isNotNull()).select("factor", "value", F.inline(F.array(
        F.struct(F.lit(0).alias("y"), (F.col("rows") - F.col("churned")).alias("rows")),
        F.struct(F.lit(1).alias("y"), F.col("churned").alias("rows")))))


def cramers_v(counts: DataFrame) -> DataFrame:
    """Chi-square test of independence per factor (Yates-corrected at one degree of freedom) and Cramér's V."""
    per_val = counts.groupBy("factor", "value").agg(
        F.sum(F.when(F.col("y") == 1, F.col("rows"))).alias("o1"), F.sum(F.when(F.col("y") == 0, F.col("rows"))).alias("o0"))
    w = Window.partitionBy("factor")
    m = per_val.withColumns({
        "rt": F.col("o0") + F.col("o1"), "c1": F.sum("o1").over(w), "c0": F.sum("o0").over(w),
        "r": F.count(F.lit(1)).over(w)})
    m = m.withColumns({"n": F.col("c0") + F.col("c1"),
                       "c": (F.col("c0") > 0).cast("int") + (F.col("c1") > 0).cast("int")})
    m = m.withColumn("dof", ((F.col("r") - 1) * (F.col("c") - 1)).cast("int"))

    def term(o, col_total):
        e = F.col("rt").cast("double") * F.col(col_total) / F.col("n")
        diff = F.abs(F.col(o) - e)
        diff = F.when(F.col("dof") == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
        return F.when(F.col(col_total) > 0, diff * diff / e).otherwise(F.lit(0.0))

    m = m.withColumn("_chi", term("o0", "c0") + term("o1", "c1"))
    g = m.groupBy("factor").agg(F.sum("_chi").alias("chi2"), F.first("dof").alias("dof"), F.first("n").alias("n"),
                                F.first("r").alias("r"), F.first("c").alias("c"))
    k = F.least(F.col("r"), F.col("c"))
    v = F.when(k <= 1, F.lit(0.0)).otherwise(round_half_even(F.sqrt(F.col("chi2") / (F.col("n") * (k - 1))), 4))
    chi2 = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.col("chi2"))
    p = chi2_sf(chi2, F.col("dof"))
    return g.select("factor", chi2.alias("chi2"), F.col("dof").cast("int"), v.alias("v"), p.alias("p_value"),
                    (p < 0.05).alias("significant"))


def category_spread(lift: DataFrame) -> DataFrame:
    """Highest- and lowest-churn value per factor (ties to the value first in text order) and their gap."""
    one = lift.groupBy("factor").agg(
        F.min(F.struct((-F.col("churn_pct")).alias("k"), F.col("value").alias("value"))).alias("hi"),
        F.min(F.struct(F.col("churn_pct").alias("churn_pct"), F.col("value").alias("value"))).alias("lo"))
    hi_pct = -F.col("hi.k")
    return one.select("factor", F.col("hi.value").alias("high_value"), hi_pct.alias("high_pct"),
                      F.col("lo.value").alias("low_value"), F.col("lo.churn_pct").alias("low_pct"),
                      round_half_even(hi_pct - F.col("lo.churn_pct")).alias("gap"))


def median_split_churn(df: DataFrame, factors: list[str] | None = None) -> DataFrame:
    """Churn above and at-or-below each numeric factor's interpolated median; the larger is reported."""
    factors = factors or presets.NUMERIC_FACTORS
    y = churn_flag()
    long = df.select(F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("x")) for f in factors])))
    med = exact_quantiles(long, "x", [0.5], ["factor"]).select("factor", F.col("q")[0].alias("median"))
    medians = med.select(F.map_from_entries(F.collect_list(F.struct("factor", "median")))).scalar()
    sides = []
    for i, f in enumerate(factors):
        x, m = F.col(f).cast("double"), medians[f]
        sides += [F.avg(F.when((x > m) & ~F.isnan(x), y)).alias(f"a{i}"), F.avg(F.when(x <= m, y)).alias(f"b{i}")]
    one = df.agg(*sides)
    g = one.select(F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), medians[f].alias("median"), pct(F.col(f"a{i}")).alias("above_pct"),
                                               pct(F.col(f"b{i}")).alias("below_pct")) for i, f in enumerate(factors)])))
    return g.filter(F.col("median").isNotNull()).withColumn("reported_pct", F.greatest("above_pct", "below_pct"))


def top_churn_drivers(pb: DataFrame, cv: DataFrame, split: DataFrame, spread: DataFrame) -> DataFrame:
    """Numeric and categorical drivers ranked together by strength; ties keep numerics first, then list order."""
    num = pb.join(split.select("factor", F.col("reported_pct").alias("churn_pct")), "factor", "left").select(
        "factor", F.lit("numeric").alias("type"), F.col("abs_r").alias("strength"), "direction", "significant",
        "churn_pct", F.lit(0).alias("_t"), _position(presets.NUMERIC_FACTORS, F.col("factor")).alias("_pos"))
    cat = cv.join(spread.select("factor", F.col("high_pct").alias("churn_pct")), "factor", "left").select(
        "factor", F.lit("categorical").alias("type"), F.col("v").alias("strength"),
        F.lit("association").alias("direction"), "significant", "churn_pct", F.lit(1).alias("_t"),
        _position(presets.CATEGORICAL_FACTORS, F.col("factor")).alias("_pos"))
    allf = num.unionByName(cat)
    w = Window.orderBy(F.col("strength").desc_nulls_last(), "_t", "_pos")
    ranked = allf.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("factor", "rank", "type", "strength", "direction", "significant", "churn_pct",
                         (F.col("rank") <= 10).alias("in_top10"))


PERSONA_MEANS = [("mean_tenure", "tenure"), ("mean_monthly", "MonthlyCharges"), ("mean_total", "TotalCharges"),
                 ("mean_services", "ServiceCount"), ("mean_engagement", "EngagementScore"),
                 ("mean_health", "CustomerHealthIndex"), ("mean_retention", "RetentionScore"),
                 ("mean_clv", "CLV_Estimate")]
PERSONA_YES = ["SeniorCitizen", "Partner", "Dependents", "PaperlessBilling"] + presets.ADDON_SERVICES
PERSONA_MIX = ["Contract", "PaymentMethod", "InternetService"]


def persona_profiles(df: DataFrame, personas: list[Rule]) -> DataFrame:
    """Long (persona, measure, value) profile of each persona; an empty persona has only count 0."""
    total = df.select(F.count(F.lit(1))).scalar()
    m = membership(df, personas, "persona")
    yes_names = {"SeniorCitizen": "pct_senior", "Partner": "pct_partner", "Dependents": "pct_dependents",
                 "PaperlessBilling": "pct_paperless"}
    g = m.groupBy("persona").agg(
        F.count(F.lit(1)).alias("count"), F.median("tenure").alias("median_tenure"),
        F.sum("MonthlyCharges").alias("sum_monthly"),
        *[F.avg(c).alias(n) for n, c in PERSONA_MEANS],
        *[F.avg(F.col(c).eqNullSafe("Yes").cast("double")).alias(yes_names.get(c, f"pct_{c}")) for c in PERSONA_YES])
    measure_cols = ["count", "mean_tenure", "median_tenure", "mean_monthly", "sum_monthly", "mean_total",
                    "mean_services", "mean_engagement", "mean_health", "mean_retention", "mean_clv"]
    pct_cols = [yes_names.get(c, f"pct_{c}") for c in PERSONA_YES]
    entries = [F.struct(F.lit(c).alias("measure"), round_half_even(F.col(c).cast("double")).alias("value"))
               for c in measure_cols]
    entries.append(F.struct(F.lit("pct_of_all").alias("measure"), pct(F.col("count") / total).alias("value")))
    entries += [F.struct(F.lit(c).alias("measure"), pct(F.col(c)).alias("value")) for c in pct_cols]
    base = g.select("persona", F.inline(F.array(*entries)))
    mix_entries = F.explode(F.array(*[F.struct(F.lit(d).alias("d"), F.col(d).alias("v")) for d in PERSONA_MIX]))
    mix = m.select("persona", mix_entries.alias("e")).select("persona", "e.*").filter(F.col("v").isNotNull()) \
        .groupBy("persona", "d", "v").agg(F.count(F.lit(1)).alias("n"))
    mix = mix.select("persona", F.concat(F.col("d"), F.lit("="), F.col("v")).alias("measure"),
                     pct(F.col("n") / F.sum("n").over(Window.partitionBy("persona", "d"))).alias("value"))
    spark = df.sparkSession
    names = spark.createDataFrame([(p.name,) for p in personas], "persona string")
    empty = names.join(g.select("persona"), "persona", "left_anti").select(
        "persona", F.lit("count").alias("measure"), F.lit(0.0).alias("value"))
    return base.unionByName(mix).unionByName(empty)


COMPARISON_MEASURES = ["mean_tenure", "mean_monthly", "mean_services", "mean_engagement", "mean_health",
                       "mean_clv", "pct_senior", "pct_partner", "pct_paperless"]


def persona_comparison(profiles: DataFrame, loyal: str = "loyal", leaver: str = "early_leaver") -> DataFrame:
    """Loyal minus early-leaver gap on nine measures; no rows if either persona is empty."""
    sizes = profiles.filter(F.col("measure") == "count").groupBy().agg(
        F.max(F.when(F.col("persona") == loyal, F.col("value"))).alias("a"),
        F.max(F.when(F.col("persona") == leaver, F.col("value"))).alias("b"))
    both = sizes.select(F.coalesce((F.col("a") > 0) & (F.col("b") > 0), F.lit(False)).alias("ok")).scalar()
    p = profiles.filter(F.col("measure").isin(*COMPARISON_MEASURES)).groupBy("measure").agg(
        F.max(F.when(F.col("persona") == loyal, F.col("value"))).alias("loyal"),
        F.max(F.when(F.col("persona") == leaver, F.col("value"))).alias("leaver"))
    diff = round_half_even(F.col("loyal") - F.col("leaver"))
    out = p.filter(both).withColumn("difference", diff)
    return out.select("measure", "loyal", "leaver", "difference",
                      F.when(F.col("leaver") == 0, F.lit(0.0))
                      .otherwise(round_half_even(F.lit(100.0) * F.col("difference") / F.col("leaver")))
                      .alias("pct_difference"))


def revenue_impact(df: DataFrame, dims=("Contract", "InternetService", "PaymentMethod")) -> DataFrame:
    """Churned count and monthly, annual and lifetime revenue lost per value of each dimension."""
    y = churn_flag()
    entries = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims]))
    long = df.select(y.alias("_y"), "MonthlyCharges", "TotalCharges", entries.alias("e")) \
        .select("_y", "MonthlyCharges", "TotalCharges", "e.*").filter(F.col("value").isNotNull())
    churned = F.col("_y") == 1
    g = long.groupBy("dimension", "value").agg(
        F.sum("_y").alias("churned"), F.coalesce(F.sum(F.when(churned, F.col("MonthlyCharges"))), F.lit(0.0)).alias("m"),
        F.coalesce(F.sum(F.when(churned, F.col("TotalCharges"))), F.lit(0.0)).alias("l"))
    monthly = round_half_even(F.col("m"))
    return g.select("dimension", "value", F.col("churned").cast("long"), monthly.alias("monthly_loss"),
                    round_half_even(F.lit(12.0) * monthly).alias("annual_loss"),
                    round_half_even(F.col("l")).alias("lifetime_loss"))


def risk_patterns(df: DataFrame, patterns: list[Rule]) -> DataFrame:
    """Members, churn, lift index, active members' monthly charges and severity per non-empty pattern."""
    overall = df.select(F.avg(churn_flag()).alias("o")).scalar()
    m = membership(df, patterns, "pattern").withColumn("_y", churn_flag())
    g = m.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("_r"),
        F.coalesce(F.sum(F.when(F.col("_y") == 0, F.col("MonthlyCharges"))), F.lit(0.0)).alias("_am"),
        F.avg("MonthlyCharges").alias("_mm"))
    severity = F.create_map(*[x for r in patterns for x in (F.lit(r.name), F.lit(r.label))])
    return g.select(
        "pattern", F.col("rows").cast("long"), pct(F.col("_r")).alias("churn_pct"),
        F.when(overall > 0, round_half_even(F.col("_r") / overall)).otherwise(F.lit(0.0)).alias("index"),
        round_half_even(F.col("_am")).alias("active_monthly"), round_half_even(F.col("_mm")).alias("mean_monthly"),
        severity[F.col("pattern")].alias("severity"))


def service_impact(df: DataFrame, services: list[str] | None = None) -> DataFrame:
    """Churn with and without each add-on among subscribers who could have it."""
    services = services or presets.ADDON_SERVICES
    y = churn_flag()
    one = df.agg(*[F.avg(F.when(F.col(s) == "Yes", y)).alias(f"w{i}") for i, s in enumerate(services)],
                 *[F.avg(F.when(F.col(s) == "No", y)).alias(f"o{i}") for i, s in enumerate(services)])
    rows = []
    for i, s in enumerate(services):
        w, o = pct(F.col(f"w{i}")), pct(F.col(f"o{i}"))
        red = round_half_even(o - w)
        prot = F.when(o > 0, round_half_even(F.lit(100.0) * red / o)).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(s).alias("service"), w.alias("with_pct"), o.alias("without_pct"),
                             red.alias("reduction"), prot.alias("protective_pct"), F.lit(i).alias("_pos")))
    return one.select(F.inline(F.array(*rows)))


def driver_summary(df: DataFrame, drivers: DataFrame, patterns_out: DataFrame, patterns: list[Rule],
                   services: DataFrame, comparison: DataFrame, lift: DataFrame) -> DataFrame:
    """One-row digest: overall churn, strongest driver, pattern and service, tenure and contract gaps."""
    ordinal = F.create_map(*[x for r in patterns for x in (F.lit(r.name), F.lit(r.ordinal))])
    top_driver = drivers.filter(F.col("rank") == 1).select(F.first("factor")).scalar()
    top_pattern = patterns_out.select(F.min(F.struct(-F.col("churn_pct"), ordinal[F.col("pattern")],
                                                     F.col("pattern"))).alias("p")).select("p.pattern").scalar()
    top_service = services.select(F.min(F.struct(-F.col("reduction"), F.col("_pos"), F.col("service"))).alias("s")) \
        .select("s.service").scalar()
    tenure_gap = comparison.filter(F.col("measure") == "mean_tenure").select(F.first("difference")).scalar()
    contract = lift.filter(F.col("factor") == "Contract").agg(
        F.max(F.when(F.col("value") == "Month-to-month", F.col("churn_pct"))).alias("m"),
        F.max(F.when(F.col("value") == "Two year", F.col("churn_pct"))).alias("t"))
    contract_gap = contract.select(round_half_even(F.col("m") - F.col("t"))).scalar()
    one = df.agg(F.avg(churn_flag()).alias("c"), F.count(F.lit(1)).alias("rows"))
    return one.select(pct(F.col("c")).alias("churn_pct"), F.col("rows").cast("long"),
                      top_driver.alias("top_driver"), top_pattern.alias("top_pattern"),
                      top_service.alias("top_service"), tenure_gap.alias("tenure_gap"),
                      contract_gap.alias("contract_gap"))
