"""Repayment history features from the instalment log.

The log holds one row per past instalment; ``repay_date`` is ``2200-01-01`` for
an instalment never paid. Per borrower and per loan we compute how many
instalments there are, how many distinct loans (or borrowers), mean instalment
number, amounts due, overdue counts and odds, and days-early statistics.

Both keys use the same function, so the borrower and the loan families cannot
drift apart. Each family is a single aggregate: the distinct count is planned by
Spark as a pre-aggregation on (key, other id) followed by the per-key aggregate,
both with map-side combining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.functions.columns import gap_days, ieee_divide, overdue_flag
from loancast.operators.grouped import numeric_stats


@dataclass(frozen=True)
class RepayKey:
    """Naming of one repayment-history family."""

    key: str  # grouping key
    other: str  # the id that is counted and distinct-counted
    stat_prefix: str  # prefix of count, order, amount and gap columns
    overdue_prefix: str  # prefix of the overdue columns


BY_USER = RepayKey("user_id", "listing_id", "user_repay", "user_id_overdue")
BY_LISTING = RepayKey("listing_id", "user_id", "listing_id_repay", "listing_id_overdue")


def repay_log_flags(logs: DataFrame) -> DataFrame:
    """Per instalment: ``overdue`` (1 only for the sentinel date) and ``gap_date``.

    ``gap_date`` is due date minus repayment date in days, positive when paid
    early, negative when late, null when overdue.
    """
    return logs.select(
        "user_id",
        "listing_id",
        "order_id",
        overdue_flag("repay_date").alias("overdue"),
        gap_days("due_date", "repay_date").alias("gap_date"),
        "due_amt",
    )


def repay_history(logs: DataFrame, names: RepayKey, parts: tuple[str, ...] = ("counts", "order", "amounts", "overdue", "gaps")) -> DataFrame:
    """Repayment statistics per ``names.key``; one row per non-null key.

    ``parts`` selects the column groups, in the order they appear:

    - counts: ``<p>_count`` (rows with a non-null other id), ``<p>_nunique`` (exact)
    - order: ``<p>_order_id_mean``
    - amounts: ``<p>_due_amt_{mean,sum,max}``, the sum being 0 over no values
    - overdue: ``<o>_0``, ``<o>_1`` and ``<o>_rate`` = overdue / not overdue, odds
      rather than a share, so +Infinity when every instalment is overdue
    - gaps: ``<p>_gap_date_{mean,sum,max,var}`` over paid instalments; the sum is
      0 when there are none, the other statistics null
    """
    flags = repay_log_flags(logs).where(F.col(names.key).isNotNull())
    p, o = names.stat_prefix, names.overdue_prefix
    aggs = []
    if "counts" in parts:
        aggs += [
            F.count(names.other).alias(f"{p}_count"),
            F.countDistinct(names.other).alias(f"{p}_nunique"),
        ]
    if "order" in parts:
        aggs += [F.avg("order_id").alias(f"{p}_order_id_mean")]
    if "amounts" in parts:
        aggs += numeric_stats(F.col("due_amt"), f"{p}_due_amt", ["mean", "sum", "max"], "double")
    if "overdue" in parts:
        aggs += [
            F.count_if(F.col("overdue") == 0).alias(f"{o}_0"),
            F.count_if(F.col("overdue") == 1).alias(f"{o}_1"),
        ]
    if "gaps" in parts:
        aggs += numeric_stats(F.col("gap_date"), f"{p}_gap_date", ["mean", "sum", "max", "var"], "bigint")
    out = flags.groupBy(names.key).agg(*aggs)
    if "overdue" in parts:
        cols = [c for c in out.columns]
        at = cols.index(f"{o}_1") + 1
        rate = ieee_divide(F.col(f"{o}_1"), F.col(f"{o}_0")).alias(f"{o}_rate")
        out = out.select(*[F.col(c) for c in cols[:at]], rate, *[F.col(c) for c in cols[at:]])
    return out


def user_repay_history(logs: DataFrame) -> DataFrame:
    """The 13 borrower repayment features, one row per borrower."""
    return repay_history(logs, BY_USER)


def listing_repay_history(logs: DataFrame) -> DataFrame:
    """The 13 loan repayment features, one row per loan."""
    return repay_history(logs, BY_LISTING)


def approx_distinct_per_key(logs: DataFrame, key: str, other: str, out: str, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct ``other`` values per ``key`` with a theta sketch.

    The sketch is exact while a group holds fewer than 2^``lg_nom_entries``
    distinct values and has a relative standard error of about
    1/sqrt(2^``lg_nom_entries``) above that. Unlike an exact distinct count it
    needs no shuffle on (key, value) pairs: sketches merge map-side.
    """
    return (
        logs.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.coalesce(
                F.theta_sketch_estimate(F.theta_sketch_agg(other, lg_nom_entries)),
                F.lit(0),
            ).cast("bigint").alias(out)
        )
    )


# DuckDB statement of the borrower repayment features over a view named
# user_repay_logs; the loan version swaps the key and the counted id.
USER_REPAY_HISTORY_SQL = """
SELECT user_id,
       CAST(count(listing_id) AS BIGINT) AS user_repay_count,
       CAST(count(DISTINCT listing_id) AS BIGINT) AS user_repay_nunique,
       avg(order_id) AS user_repay_order_id_mean,
       avg(due_amt) AS user_repay_due_amt_mean,
       coalesce(sum(due_amt), 0) AS user_repay_due_amt_sum,
       max(due_amt) AS user_repay_due_amt_max,
       CAST(count_if(repay_date <> DATE '2200-01-01' OR repay_date IS NULL) AS BIGINT) AS user_id_overdue_0,
       CAST(count_if(repay_date = DATE '2200-01-01') AS BIGINT) AS user_id_overdue_1,
       CASE WHEN count_if(repay_date <> DATE '2200-01-01' OR repay_date IS NULL) = 0 THEN 'Infinity'::DOUBLE
            ELSE count_if(repay_date = DATE '2200-01-01')::DOUBLE
                 / count_if(repay_date <> DATE '2200-01-01' OR repay_date IS NULL) END AS user_id_overdue_rate,
       avg(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END) AS user_repay_gap_date_mean,
       CAST(coalesce(sum(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END), 0) AS BIGINT) AS user_repay_gap_date_sum,
       CAST(max(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END) AS INT) AS user_repay_gap_date_max,
       var_samp(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END) AS user_repay_gap_date_var
FROM user_repay_logs
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

LISTING_REPAY_HISTORY_SQL = """
SELECT listing_id,
       CAST(count(user_id) AS BIGINT) AS listing_id_repay_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS listing_id_repay_nunique,
       avg(order_id) AS listing_id_repay_order_id_mean,
       avg(due_amt) AS listing_id_repay_due_amt_mean,
       coalesce(sum(due_amt), 0) AS listing_id_repay_due_amt_sum,
       max(due_amt) AS listing_id_repay_due_amt_max,
       CAST(count_if(repay_date <> DATE '2200-01-01' OR repay_date IS NULL) AS BIGINT) AS listing_id_overdue_0,
       CAST(count_if(repay_date = DATE '2200-01-01') AS BIGINT) AS listing_id_overdue_1,
       CASE WHEN count_if(repay_date <> DATE '2200-01-01' OR repay_date IS NULL) = 0 THEN 'Infinity'::DOUBLE
            ELSE count_if(repay_date = DATE '2200-01-01')::DOUBLE
                 / count_if(repay_date <> DATE '2200-01-01' OR repay_date IS NULL) END AS listing_id_overdue_rate,
       avg(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END) AS listing_id_repay_gap_date_mean,
       CAST(coalesce(sum(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END), 0) AS BIGINT) AS listing_id_repay_gap_date_sum,
       CAST(max(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END) AS INT) AS listing_id_repay_gap_date_max,
       var_samp(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END) AS listing_id_repay_gap_date_var
FROM user_repay_logs
WHERE listing_id IS NOT NULL
GROUP BY listing_id
"""

REPAY_LOG_FLAGS_SQL = """
SELECT user_id, listing_id, order_id,
       CAST(CASE WHEN repay_date = DATE '2200-01-01' THEN 1 ELSE 0 END AS INT) AS overdue,
       CAST(CASE WHEN repay_date <> DATE '2200-01-01' THEN date_diff('day', repay_date, due_date) END AS INT) AS gap_date
FROM user_repay_logs
"""


def _part_sql(full: str, key: str, cols: list[str]) -> str:
    return f"SELECT {key}, {', '.join(cols)} FROM ({full})"


USER_REPAY_COUNTS_SQL = _part_sql(USER_REPAY_HISTORY_SQL, "user_id", ["user_repay_count", "user_repay_nunique"])
USER_REPAY_ORDER_SQL = _part_sql(USER_REPAY_HISTORY_SQL, "user_id", ["user_repay_order_id_mean"])
USER_REPAY_AMOUNTS_SQL = _part_sql(
    USER_REPAY_HISTORY_SQL, "user_id", ["user_repay_due_amt_mean", "user_repay_due_amt_sum", "user_repay_due_amt_max"]
)
USER_OVERDUE_SQL = _part_sql(USER_REPAY_HISTORY_SQL, "user_id", ["user_id_overdue_0", "user_id_overdue_1", "user_id_overdue_rate"])
USER_REPAY_GAPS_SQL = _part_sql(
    USER_REPAY_HISTORY_SQL, "user_id",
    ["user_repay_gap_date_mean", "user_repay_gap_date_sum", "user_repay_gap_date_max", "user_repay_gap_date_var"],
)
LISTING_REPAY_COUNTS_SQL = _part_sql(LISTING_REPAY_HISTORY_SQL, "listing_id", ["listing_id_repay_count", "listing_id_repay_nunique"])
LISTING_REPAY_ORDER_SQL = _part_sql(LISTING_REPAY_HISTORY_SQL, "listing_id", ["listing_id_repay_order_id_mean"])
LISTING_REPAY_AMOUNTS_SQL = _part_sql(
    LISTING_REPAY_HISTORY_SQL, "listing_id",
    ["listing_id_repay_due_amt_mean", "listing_id_repay_due_amt_sum", "listing_id_repay_due_amt_max"],
)
LISTING_OVERDUE_SQL = _part_sql(
    LISTING_REPAY_HISTORY_SQL, "listing_id", ["listing_id_overdue_0", "listing_id_overdue_1", "listing_id_overdue_rate"]
)
LISTING_REPAY_GAPS_SQL = _part_sql(
    LISTING_REPAY_HISTORY_SQL, "listing_id",
    ["listing_id_repay_gap_date_mean", "listing_id_repay_gap_date_sum", "listing_id_repay_gap_date_max", "listing_id_repay_gap_date_var"],
)
