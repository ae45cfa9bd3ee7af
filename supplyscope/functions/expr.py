"""Column expressions shared by the operators (all built-in, JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num/den as double, null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num, den) -> Column:
    """100*num/den as double, null when den is 0."""
    return F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double"))


def count_if(cond: Column) -> Column:
    """Number of rows where cond is true (as bigint)."""
    return F.count(F.when(cond, F.lit(1)))


def month_str(c) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col(c), "yyyy-MM")


def clip(c, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col(c), F.lit(lo)), F.lit(hi))


def html_escape(c) -> Column:
    """Escape &, <, >, " and ' for HTML (ampersand first)."""
    out = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    for raw, safe in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(safe))
    return out


def null_safe_key(*cols) -> Column:
    """Join parts with '_' writing a null part as 'None' (string keys for encodings)."""
    return F.concat_ws("_", *[F.coalesce(col(c).cast("string"), F.lit("None")) for c in cols])
