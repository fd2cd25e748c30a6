"""Grouped statistics used by every feature family.

Each helper returns aggregate expressions, so one ``groupBy().agg()`` per table
and key computes a whole family in a single shuffle with map-side partial
aggregation. That keeps a borrower holding a large share of rows from landing
in one task: each task pre-aggregates its own rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAT_FUNCS = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "var": F.var_samp,
    "count": F.count,
}


def numeric_stats(value: Column, prefix: str, stats: list[str], sum_type: str | None = None) -> list[Column]:
    """Aggregates ``<prefix>_<stat>`` of ``value`` over a group.

    ``mean``, ``min``, ``max`` and ``count`` skip nulls; ``var`` is the sample
    variance, null below two values; ``sum`` over no values is 0 (Spark's own
    ``sum`` would give null).
    """
    out = []
    for s in stats:
        if s == "sum":
            total = F.sum(value)
            if sum_type:
                total = total.cast(sum_type)
            out.append(F.coalesce(total, F.lit(0).cast(sum_type or "double")).alias(f"{prefix}_{s}"))
        else:
            out.append(STAT_FUNCS[s](value).alias(f"{prefix}_{s}"))
    return out


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of a column whose values become output columns."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    return [r[0] for r in rows.collect()]
