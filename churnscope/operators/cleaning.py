"""Cleaning the raw billing export into one typed row per subscriber."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import presets
from churnscope.operators.picking import pick_rows

# A lifetime total parses when, trimmed, it is an optional sign, digits and an optional fraction.
NUMERIC_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Leading or trailing Unicode white space (tab, newline, no-break space, ...).
EDGE_SPACE = r"(?U)^\s+|\s+$"
# A value that is empty or only Unicode white space.
BLANK_TEXT = r"(?U)^\s*$"


def trim_unicode(c: Column) -> Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def parse_total_charges(c: Column) -> Column:
    """Text to double; anything that is not a plain decimal number becomes NULL."""
    t = trim_unicode(c)
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def senior_as_text(c: Column) -> Column:
    """0 -> 'No', 1 -> 'Yes', anything else -> NULL."""
    return F.when(c == 0, F.lit("No")).when(c == 1, F.lit("Yes")).otherwise(F.lit(None).cast("string"))


def impute_total_charges(total: Column, tenure: Column, monthly: Column) -> Column:
    """A missing total becomes tenure * monthly charge, or 0 when that is missing too."""
    return F.coalesce(total, tenure.cast("double") * monthly, F.lit(0.0))


def first_per_key(df: DataFrame, key: str = presets.KEY, order_col: str = presets.ORDER_COLUMN,
                  columns: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``."""
    columns = columns or [c for c in df.columns if c not in (key, order_col)]
    return pick_rows(df.select(key, order_col, *columns), [key], [order_col])


def type_subscriber_columns(df: DataFrame) -> DataFrame:
    """Per-row typing of the export: senior flag as text, NaN charges as NULL, totals parsed and imputed."""
    monthly = nan_to_null(F.col("MonthlyCharges").cast("double"))
    total = impute_total_charges(parse_total_charges(F.col("TotalCharges")), F.col("tenure"), monthly)
    return df.withColumns({
        "SeniorCitizen": senior_as_text(F.col("SeniorCitizen")),
        "tenure": F.col("tenure").cast("int"),
        "MonthlyCharges": monthly,
        "TotalCharges": total,
    })


def clean_subscribers(extract: DataFrame) -> DataFrame:
    """One typed row per subscriber key: the first exported record of each key.

    Rows without a key are dropped; keys compare exactly (case and white space
    matter).  Bad values are kept verbatim; no row is removed for a value.
    """
    data_cols = [c for c in presets.SUBSCRIBER_COLUMNS if c != presets.KEY]
    keyed = extract.filter(F.col(presets.KEY).isNotNull()).select(presets.ORDER_COLUMN, presets.KEY, *data_cols)
    first = first_per_key(keyed, columns=data_cols)
    return type_subscriber_columns(first).select(*presets.SUBSCRIBER_COLUMNS)
