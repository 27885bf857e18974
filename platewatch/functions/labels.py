"""Risk codes as words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk words for class codes 0, 1 and 2; any other code, or null, reads as the last word.
RISK_WORDS = ("Low", "Medium", "High")


def risk_label(code: Column | str, names: tuple[str, ...] = RISK_WORDS) -> Column:
    """Word for a risk code: code i gives names[i]; unknown or null codes give names[-1]."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for i, name in enumerate(names[:-1]):
        expr = (F.when(code == i, F.lit(name)) if expr is None else expr.when(code == i, F.lit(name)))
    return expr.otherwise(F.lit(names[-1]))
