"""Data-quality checks of the cleaning job.

Each check is one aggregate over the raw export or the cleaned table; many
counters share a single pass (``count_if`` per rule).  The check log unions
the checks' rows as ``(check, column, status, records_affected)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import presets
from churnscope.functions.columns import pct, round_half_even
from churnscope.operators.cleaning import BLANK_TEXT, parse_total_charges, nan_to_null
from churnscope.operators.quantiles import exact_quantiles

LOG_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("column", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("records_affected", T.LongType()),
])


VALIDITY_RULES = [
    ("negative_tenure", "FAIL", lambda: F.col("tenure") < 0),
    ("nonpositive_monthly", "WARN", lambda: F.col("MonthlyCharges") <= 0),
    ("negative_total", "FAIL", lambda: F.col("TotalCharges") < 0),
    ("invalid_key", "FAIL", lambda: F.col("customerID").rlike(BLANK_TEXT)),
    ("total_below_monthly", "WARN", lambda: (F.col("tenure") >= 2) & (F.col("TotalCharges") < F.col("MonthlyCharges"))),
]


CONSISTENCY_RULES = [("phone_multiple_lines", "PhoneService", "No", "MultipleLines", "No phone service")] + [
    (f"internet_{svc}", "InternetService", "No", svc, "No internet service") for svc in presets.ADDON_SERVICES]


def _status(count: Column, bad: str) -> Column:
    return F.when(count > 0, F.lit(bad)).otherwise(F.lit("PASS"))


def _stack(one: DataFrame, rows: list[Column]) -> DataFrame:
    return one.select(F.inline(F.array(*rows)))


def schema_check(spark: SparkSession, columns: list[str], expected: list[str] | None = None) -> DataFrame:
    """Expected columns that are absent (FAIL) and other columns present (WARN); exact names."""
    expected = expected or presets.SUBSCRIBER_COLUMNS
    ignore = set(presets.EXPORT_METADATA_COLUMNS)
    rows = [(c, "FAIL") for c in expected if c not in columns]
    rows += [(c, "WARN") for c in columns if c not in expected and c not in ignore]
    return spark.createDataFrame(rows, "column string, status string")


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _text_columns(df: DataFrame) -> list[str]:
    return [c for c in presets.SUBSCRIBER_COLUMNS
            if c in df.columns and isinstance(df.schema[c].dataType, T.StringType)]


def raw_profile(raw: DataFrame) -> DataFrame:
    """One pass over the raw export: rows, nulls per column, blank text per text column, unparsable totals.

    The checks on the raw export read their counters from this one-row
    aggregate, so the export is scanned once for all of them.
    """
    present = [c for c in presets.SUBSCRIBER_COLUMNS if c in raw.columns]
    parsed = parse_total_charges(F.col("TotalCharges"))
    product = F.col("tenure").cast("double") * nan_to_null(F.col("MonthlyCharges").cast("double"))
    bad = parsed.isNull()
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_missing(raw, c)).alias(f"null__{c}") for c in present],
        *[F.count_if(F.col(c).rlike(BLANK_TEXT)).alias(f"blank__{c}") for c in _text_columns(raw)],
        F.count_if(bad).alias("tc_bad"), F.count_if(bad & product.isNotNull()).alias("tc_product"))


def clean_profile(cleaned: DataFrame) -> DataFrame:
    """One pass over the cleaned table: rows, nulls per column, value-rule and consistency counters."""
    present = [c for c in presets.SUBSCRIBER_COLUMNS if c in cleaned.columns]
    return cleaned.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_missing(cleaned, c)).alias(f"null__{c}") for c in present],
        *[F.count_if(F.coalesce(p(), F.lit(False))).alias(f"rule__{n}") for n, _, p in VALIDITY_RULES],
        *[F.count_if((F.col(cc) == cv) & ~F.col(tc).eqNullSafe(tv)).alias(f"rule__{n}")
          for n, cc, cv, tc, tv in CONSISTENCY_RULES])


def null_profile(raw: DataFrame, cleaned: DataFrame, raw_prof: DataFrame | None = None,
                 clean_prof: DataFrame | None = None) -> DataFrame:
    """Nulls per subscriber column (NaN counts as null) in the raw export and after cleaning, plus 'ALL'."""
    rp = raw_prof if raw_prof is not None else raw_profile(raw)
    cp = clean_prof if clean_prof is not None else clean_profile(cleaned)
    cols = presets.SUBSCRIBER_COLUMNS

    def count(prof, c):
        return F.col(f"{prof}.null__{c}") if c in (raw.columns if prof == "r" else cleaned.columns) else F.lit(0)

    both = rp.select(F.struct(*rp.columns).alias("r")).withColumn(
        "c", cp.select(F.struct(*cp.columns)).scalar())
    entries = [F.struct(F.lit(c).alias("column"), count("r", c).cast("long").alias("nulls_raw"),
                        count("c", c).cast("long").alias("nulls_clean")) for c in cols]
    sum_r = sum((count("r", c).cast("long") for c in cols), F.lit(0).cast("long"))
    sum_c = sum((count("c", c).cast("long") for c in cols), F.lit(0).cast("long"))
    entries.append(F.struct(F.lit("ALL").alias("column"), sum_r.alias("nulls_raw"), sum_c.alias("nulls_clean")))
    out = both.select(F.inline(F.array(*entries)))
    return out.select("column", "nulls_raw", "nulls_clean",
                      _status(F.col("nulls_raw"), "WARN").alias("status_raw"),
                      _status(F.col("nulls_clean"), "FAIL").alias("status_clean"))


def blank_profile(raw: DataFrame, raw_prof: DataFrame | None = None) -> DataFrame:
    """Non-null text values that are empty or only Unicode white space, per text column with any."""
    rp = raw_prof if raw_prof is not None else raw_profile(raw)
    cols = _text_columns(raw)
    out = _stack(rp, [F.struct(F.lit(c).alias("column"), F.col(f"blank__{c}").cast("long").alias("blank_values"))
                      for c in cols])
    return out.filter(F.col("blank_values") > 0).withColumn("status", F.lit("WARN"))


def total_charges_parse(raw: DataFrame, raw_prof: DataFrame | None = None) -> DataFrame:
    """How many lifetime totals failed to parse and how they were filled (all raw rows)."""
    rp = raw_prof if raw_prof is not None else raw_profile(raw)
    n, p = F.col("tc_bad"), F.col("tc_product")
    return rp.select(n.cast("long").alias("not_numeric"), p.cast("long").alias("filled_product"),
                     (n - p).cast("long").alias("filled_zero"),
                     F.when(n > 0, F.lit("FIXED")).otherwise(F.lit("PASS")).alias("status"))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys exported more than once: row count, the kept (smallest) row_id and the surplus."""
    g = raw.filter(F.col(presets.KEY).isNotNull()).groupBy(presets.KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min(presets.ORDER_COLUMN).alias("kept_row_id"))
    return g.filter(F.col("rows") > 1).select(
        presets.KEY, F.col("rows").cast("long"), F.col("kept_row_id").cast("long"),
        (F.col("rows") - 1).cast("long").alias("surplus"))


def row_digest(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 of the values of ``cols``, the same for rows that are equal in all of them (nulls equal, NaN equal)."""
    def text(c: str) -> Column:
        # 0.0 and -0.0 are equal, and so is their sum with 0.0.
        v = F.col(c) + 0.0 if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) else F.col(c)
        return v.cast("string")

    # The length before each value tells apart where it ends.
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-"))
                                     for c in cols]), 256))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Rows repeating an earlier row in all 21 subscriber columns (nulls equal, NaN equal).

    Distinct rows are counted by their digests, which take a fraction of the
    memory and of the shuffle that whole rows would.
    """
    cols = [c for c in presets.SUBSCRIBER_COLUMNS if c in raw.columns]
    total = raw.select(F.count(F.lit(1)).alias("n")).scalar()
    distinct = raw.select(row_digest(raw, cols).alias("digest")).distinct().agg(F.count(F.lit(1)).alias("d"))
    out = distinct.select((total - F.col("d")).cast("long").alias("duplicate_rows"))
    return out.withColumn("status", _status(F.col("duplicate_rows"), "WARN"))


def domain_violations(cleaned: DataFrame, allowed: dict | None = None) -> DataFrame:
    """Distinct disallowed values (NULL included) per categorical column, with their row counts.

    Only violating (column, value) pairs leave the map side, already
    pre-aggregated.
    """
    allowed = allowed or presets.ALLOWED_VALUES
    entries = []
    for c, vals in allowed.items():
        col = F.col(c).cast("string")
        bad = col.isNull() | ~col.isin(*vals)
        entries.append(F.when(bad, F.struct(F.lit(c).alias("column"), col.alias("value"))))
    tagged = cleaned.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*")
    return tagged.groupBy("column", "value").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def validity_counts(cleaned: DataFrame, clean_prof: DataFrame | None = None) -> DataFrame:
    """Counts of the five value rules; nulls break no rule; all five rows always."""
    cp = clean_prof if clean_prof is not None else clean_profile(cleaned)
    return _stack(cp, [F.struct(F.lit(n).alias("rule"), F.col(f"rule__{n}").cast("long").alias("records_affected"),
                                _status(F.col(f"rule__{n}"), s).alias("status")) for n, s, _ in VALIDITY_RULES])


def iqr_outliers(cleaned: DataFrame, cols: list[str] | None = None, k: float = 1.5) -> DataFrame:
    """Values strictly outside [q25 - k*IQR, q75 + k*IQR] per column; rows are kept.

    Quartiles are exact (interpolated) and computed per column from the
    unpivoted values without gathering a column into one task.
    """
    cols = cols or ["tenure", "MonthlyCharges", "TotalCharges"]
    long = cleaned.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("e")) \
        .select("e.*")
    quart = exact_quantiles(long, "value", [0.25, 0.75], ["column"])
    fences = quart.select("column", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q75")).withColumns({
        "lower": F.col("q25") - k * (F.col("q75") - F.col("q25")),
        "upper": F.col("q75") + k * (F.col("q75") - F.col("q25"))})
    v = F.col("value")
    counted = long.join(F.broadcast(fences), "column").groupBy("column").agg(
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    out = fences.join(counted, "column")
    return out.select("column", "q25", "q75", "lower", "upper", F.col("outliers").cast("long"), "min", "max",
                      _status(F.col("outliers"), "WARN").alias("status"))


def consistency_violations(cleaned: DataFrame, clean_prof: DataFrame | None = None) -> DataFrame:
    """Rows whose service columns contradict the phone or internet status (a null value counts)."""
    cp = clean_prof if clean_prof is not None else clean_profile(cleaned)
    return _stack(cp, [F.struct(F.lit(n).alias("rule"), F.col(f"rule__{n}").cast("long").alias("records_affected"),
                                _status(F.col(f"rule__{n}"), "WARN").alias("status")) for n, *_ in CONSISTENCY_RULES])


def payment_methods(cleaned: DataFrame) -> DataFrame:
    """Distinct payment methods (NULL as its own value) with their row counts."""
    return cleaned.groupBy("PaymentMethod").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def _shared(spark: SparkSession, one_row: DataFrame) -> DataFrame:
    """A one-row aggregate as a scalar subquery, so every check reading it reuses one evaluation."""
    packed = one_row.select(F.struct(*one_row.columns).alias("p")).scalar()
    return spark.range(1).select(packed.alias("p")).select("p.*")


def quality_report(spark: SparkSession, raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every check of the cleaning job as (check, column, status, records_affected)."""
    def log(df: DataFrame, check: str, column, status, count) -> DataFrame:
        col = F.lit(None).cast("string") if column is None else column
        return df.select(F.lit(check).alias("check"), col.alias("column"), status.alias("status"),
                         count.cast("long").alias("records_affected"))

    rp, cp = _shared(spark, raw_profile(raw)), _shared(spark, clean_profile(cleaned))
    schema = schema_check(spark, raw.columns)
    schema_rows = log(schema, "schema_check", F.col("column"), F.col("status"), F.lit(1))
    schema_pass = log(schema.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0), "schema_check", None,
                      F.lit("PASS"), F.lit(0))
    nulls = null_profile(raw, cleaned, rp, cp)
    parts = [
        schema_rows, schema_pass,
        log(nulls, "null_profile_raw", F.col("column"), F.col("status_raw"), F.col("nulls_raw")),
        log(nulls, "null_profile_clean", F.col("column"), F.col("status_clean"), F.col("nulls_clean")),
        log(blank_profile(raw, rp), "blank_profile", F.col("column"), F.col("status"), F.col("blank_values")),
        log(total_charges_parse(raw, rp), "total_charges_parse", F.lit("TotalCharges"), F.col("status"),
            F.col("not_numeric")),
    ]
    dk = duplicate_keys(raw).agg(F.coalesce(F.sum("surplus"), F.lit(0)).alias("n"))
    parts.append(log(dk, "duplicate_keys", None, _status(F.col("n"), "FAIL"), F.col("n")))
    parts.append(log(duplicate_rows(raw), "duplicate_rows", None, F.col("status"), F.col("duplicate_rows")))
    dv = domain_violations(cleaned).groupBy("column").agg(F.sum("rows").alias("n"))
    dv_all = spark.createDataFrame([(c,) for c in presets.ALLOWED_VALUES], "column string") \
        .join(dv, "column", "left").select("column", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    parts.append(log(dv_all, "domain_violations", F.col("column"), _status(F.col("n"), "WARN"), F.col("n")))
    parts.append(log(validity_counts(cleaned, cp), "validity_counts", F.col("rule"), F.col("status"),
                     F.col("records_affected")))
    parts.append(log(iqr_outliers(cleaned), "iqr_outliers", F.col("column"), F.col("status"), F.col("outliers")))
    # the service column that must match the phone or internet status
    service = F.when(F.col("rule") == "phone_multiple_lines", "MultipleLines").otherwise(F.regexp_replace("rule", "^internet_", ""))
    parts.append(log(consistency_violations(cleaned, cp), "consistency_violations", service, F.col("status"),
                     F.col("records_affected")))
    pm = payment_methods(cleaned).agg(F.count(F.lit(1)).alias("n"))
    parts.append(log(pm, "payment_methods", F.lit("PaymentMethod"), F.lit("PASS"), F.lit(0)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_summary(raw: DataFrame, cleaned: DataFrame, report: DataFrame) -> DataFrame:
    """One row: shape before and after, churn totals, means and sums, and check tallies."""
    expected = set(presets.SUBSCRIBER_COLUMNS)
    cols_before = len([c for c in raw.columns if c in expected])
    rows_before = raw.select(F.count(F.lit(1))).scalar()
    tallies = report.agg(F.count_if(F.col("status").isin("PASS", "FIXED")).alias("passed"),
                         F.count_if(F.col("status") == "WARN").alias("warnings"),
                         F.count_if(F.col("status") == "FAIL").alias("failures")) \
        .select(F.struct("passed", "warnings", "failures")).scalar()
    churned = F.count_if(F.col("Churn").eqNullSafe("Yes"))
    one = cleaned.agg(F.count(F.lit(1)).alias("rows_after"), churned.alias("churned"),
                      F.avg("tenure").alias("mt"), F.avg("MonthlyCharges").alias("mm"),
                      F.avg("TotalCharges").alias("mtc"), F.sum("TotalCharges").alias("st"))
    return one.select(
        rows_before.cast("long").alias("rows_before"), F.col("rows_after").cast("long"),
        F.lit(cols_before).cast("int").alias("columns_before"),
        F.lit(len(presets.SUBSCRIBER_COLUMNS)).cast("int").alias("columns_after"),
        F.col("churned").cast("long"), (F.col("rows_after") - F.col("churned")).cast("long").alias("active"),
        pct(F.try_divide(F.col("churned"), F.col("rows_after"))).alias("churn_pct"),
        round_half_even(F.col("mt")).alias("mean_tenure"), round_half_even(F.col("mm")).alias("mean_monthly"),
        round_half_even(F.col("mtc")).alias("mean_total"),
        round_half_even(F.coalesce(F.col("st"), F.lit(0.0))).alias("sum_total"),
        tallies["passed"].cast("long").alias("passed"), tallies["warnings"].cast("long").alias("warnings"),
        tallies["failures"].cast("long").alias("failures"))
