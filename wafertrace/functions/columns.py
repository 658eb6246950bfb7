"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and never round-trips through Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch used to turn zone-less timestamps into microsecond counts.  Both sides
# are timestamp_ntz, so no session time zone or daylight-saving shift applies.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Raw outcome code that means "passed"; every other value, null included, is a failure.
PASS_CODE = -1
FAIL_CODE = 1


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz value."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col_of(ts))


def from_micros(us: str | Column) -> Column:
    """Inverse of :func:`micros`: a timestamp_ntz from microseconds since 1970."""
    return F.timestamp_add("MICROSECOND", col_of(us), F.expr(EPOCH_NTZ))


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into null; infinities are kept."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """A reading is missing when it is null or NaN."""
    x = col_of(c)
    return x.isNull() | F.isnan(x)


def is_infinite(c: str | Column) -> Column:
    x = col_of(c)
    return (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))


def passed_flag(label: str | Column) -> Column:
    """1 when the raw label is the pass code, else 0 (null labels included)."""
    return col_of(label).eqNullSafe(F.lit(PASS_CODE)).cast("int")


def month_text(ts: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(col_of(ts), "yyyy-MM")


def rounded_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator rounded to 2 decimals, halves away from zero.

    Computed in integer arithmetic on the exact fraction, so 1/32 gives 3.13 and
    201/20000 gives 1.01 without binary floating-point surprises.  Both inputs are
    non-negative counts.
    """
    num = col_of(numerator).cast("long")
    den = col_of(denominator).cast("long")
    # floor((20000 n + d) / (2 d)) == round-half-up of 10000 n / d; the quotient
    # stays far below 2**53, so the double division is exact enough to floor.
    hundredths = F.floor((num * 20000 + den) / (den * 2))
    return F.when(den > 0, hundredths.cast("double") / 100.0)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded 100 * numerator / denominator; null when the denominator is 0."""
    return F.try_divide(col_of(numerator).cast("double") * 100.0, col_of(denominator).cast("double"))


def duration_text(us: str | Column) -> Column:
    """Format a microsecond duration as 'D days HH:MM:SS' (whole seconds)."""
    x = col_of(us)
    secs = F.floor(x / 1_000_000)
    days = F.floor(secs / 86400)
    rem = secs - days * 86400
    return F.format_string(
        "%d days %02d:%02d:%02d",
        days.cast("long"),
        F.floor(rem / 3600).cast("long"),
        F.floor((rem % 3600) / 60).cast("long"),
        (rem % 60).cast("long"),
    )


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation that is null (not an error) for a constant input.

    Built from the regression co-moments, which skip pairs with a null on either
    side.  ANSI mode makes ``corr`` raise on a zero variance; ``try_divide`` keeps
    it a null instead.
    """
    yy, xx = col_of(y), col_of(x)
    sxy = F.regr_sxy(yy, xx)
    sxx = F.regr_sxx(yy, xx)
    syy = F.regr_syy(yy, xx)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # A constant side is detected exactly (min = max over the pairs): rounding in
    # the running means can leave a tiny non-zero variance for a constant column.
    x_pair = F.when(yy.isNotNull(), xx)
    y_pair = F.when(xx.isNotNull(), yy)
    constant = (F.min(x_pair) == F.max(x_pair)) | (F.min(y_pair) == F.max(y_pair))
    return F.when(constant | F.isnan(r), F.lit(None).cast("double")).otherwise(r)
