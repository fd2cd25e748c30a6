"""Column expressions for labels, flags and guarded arithmetic.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repayment logs mark an instalment that was never paid with this date.
OVERDUE_SENTINEL = datetime.date(2200, 1, 1)

# Label of a training loan whose first instalment was not paid on time, and
# the label the profiling reports use for the same case.
UNPAID_LABEL = -10
PROFILE_UNPAID_LABEL = -1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def paid_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` repayment date stored as text.

    ``\\N``, empty or blank text, null and anything that is not a valid date
    give null, which means "not paid".
    """
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def parse_amount(text: Column | str) -> Column:
    """Parse an amount stored as decimal text; ``\\N``, blank or bad text and ``NaN`` give null."""
    t = F.trim(_col(text))
    return F.when((t == "") | (t == "\\N"), F.lit(None).cast("double")).otherwise(
        nan_to_null(t.try_cast("double"))
    )


def repay_label(due_date: Column | str, paid: Column, unpaid: int = UNPAID_LABEL) -> Column:
    """Days paid before the due date; ``unpaid`` when there is no payment date."""
    return F.coalesce(F.datediff(_col(due_date), paid), F.lit(unpaid)).cast("int")


def overdue_flag(repay_date: Column | str) -> Column:
    """1 when the log's repayment date is the never-paid sentinel, else 0.

    A payment after the due date is still 0: only the sentinel counts.
    """
    return F.when(_col(repay_date) == F.lit(OVERDUE_SENTINEL), 1).otherwise(0).cast("int")


def gap_days(due_date: Column | str, repay_date: Column | str) -> Column:
    """Signed days paid early (negative when late); null for the sentinel."""
    rd = _col(repay_date)
    return F.when(rd != F.lit(OVERDUE_SENTINEL), F.datediff(_col(due_date), rd)).cast("int")


def ieee_divide(num: Column | str, den: Column | str) -> Column:
    """Double division with IEEE results under ANSI mode.

    ``x/0`` is +Infinity or -Infinity by the sign of ``x``; ``0/0`` and a null
    operand give null. ANSI mode would raise on a zero divisor instead.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    inf = F.lit(float("inf"))
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when((d == 0) & (n > 0), inf)
        .when((d == 0) & (n < 0), -inf)
        .when(d == 0, F.lit(None).cast("double"))
        .otherwise(F.try_divide(n, d))
    )


def nan_to_null(c: Column | str) -> Column:
    """Turn a NaN double into null so that aggregates skip it."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
