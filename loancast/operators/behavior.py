"""App behaviour counts per borrower.

The behaviour log is the largest table and one automated account can hold a
large share of it. Counting is a single ``groupBy`` whose partial aggregation
runs before the shuffle, so that account costs each task one row of state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.operators.grouped import distinct_values
from loancast.sources.workspace import checkpoint_root

TYPE_PREFIX = "behavior_type_"


def behavior_types(logs: DataFrame) -> list:
    """The sorted non-null behaviour codes present in the log (the pivot columns)."""
    return distinct_values(logs, "behavior_type")


def type_counts(logs: DataFrame) -> DataFrame:
    """Actions per (borrower, behaviour type), null type included: one scan of the log.

    Partial aggregation runs before the shuffle, so a borrower with a large
    share of the log adds one row per type and task, not its rows.
    """
    return (
        logs.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "behavior_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pivot_type_counts(counts: DataFrame, types: list, with_pivot: bool = True, with_total: bool = True) -> DataFrame:
    """``user_behavior_count`` and ``behavior_type_<v>`` per borrower from per-type counts."""
    aggs = []
    if with_total:
        aggs.append(
            F.coalesce(F.sum(F.when(F.col("behavior_type").isNotNull(), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("user_behavior_count")
        )
    if with_pivot:
        aggs += [
            F.sum(F.when(F.col("behavior_type") == F.lit(v), F.col("n"))).cast("bigint").alias(f"{TYPE_PREFIX}{v}")
            for v in types
        ]
    return counts.groupBy("user_id").agg(*aggs)


def behavior_counts(logs: DataFrame, types: list | None = None, with_pivot: bool = True, with_total: bool = True) -> DataFrame:
    """One row per borrower: ``user_behavior_count`` and ``behavior_type_<v>``.

    The total counts rows with a known type (0 when all are null). A type cell
    is null, not 0, when the borrower never did that action. When the type
    codes are not given, the per-type counts are materialised once and both
    the codes and the pivot are read from them, so the log is scanned once.
    """
    if not with_pivot:
        return logs.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.count("behavior_type").alias("user_behavior_count")
        )
    counts = type_counts(logs)
    if types is None:
        checkpoint_root(logs.sparkSession)
        counts = counts.checkpoint(eager=True)
        types = behavior_types(counts)
    return pivot_type_counts(counts, types, with_pivot, with_total)


def behavior_pivot(logs: DataFrame, types: list | None = None) -> DataFrame:
    """Per-type counts, for borrowers with at least one known type only."""
    counts = behavior_counts(logs, types, with_pivot=True, with_total=True)
    return counts.where(F.col("user_behavior_count") > 0).drop("user_behavior_count")


def behavior_counts_sql(types: list) -> str:
    cells = ",\n       ".join(
        f"CAST(sum(CASE WHEN behavior_type = {v} THEN 1 END) AS BIGINT) AS {TYPE_PREFIX}{v}" for v in types
    )
    return f"""
SELECT user_id,
       CAST(count(behavior_type) AS BIGINT) AS user_behavior_count,
       {cells}
FROM user_behavior_logs
WHERE user_id IS NOT NULL
GROUP BY user_id
"""


USER_BEHAVIOR_COUNT_SQL = """
SELECT user_id, CAST(count(behavior_type) AS BIGINT) AS user_behavior_count
FROM user_behavior_logs WHERE user_id IS NOT NULL GROUP BY user_id
"""

# The pivot statements name the behaviour codes 1 to 3 present in the tables.
USER_BEHAVIOR_FEATURES_SQL = behavior_counts_sql([1, 2, 3])

USER_BEHAVIOR_PIVOT_SQL = f"""
SELECT user_id, behavior_type_1, behavior_type_2, behavior_type_3
FROM ({USER_BEHAVIOR_FEATURES_SQL}) WHERE user_behavior_count > 0
"""
