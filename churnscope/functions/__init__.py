"""Column-level helpers shared by the operators."""

from churnscope.functions.columns import (
    churn_flag, pct, round_half_even, round_like_python, safe_div, bands, tenure_fraction,
)
