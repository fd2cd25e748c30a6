"""Unpaid instalments by the month in which their loans were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.functions.columns import overdue_flag


def vintage_overdue(listings: DataFrame, logs: DataFrame) -> DataFrame:
    """Instalments and amounts due, and their unpaid part, per month of the loan and instalment number.

    Instalments are summed up per loan before they meet the listings. Loans
    without a listing form a group of their own, with a null month.
    """
    unpaid = overdue_flag("repay_date")
    per_loan = logs.groupBy("listing_id", "order_id").agg(
        F.count("*").alias("instalments"),
        F.sum(unpaid).alias("overdue"),
        F.sum("due_amt").alias("due_amt"),
        F.sum(F.when(unpaid == 1, F.col("due_amt")).otherwise(0.0)).alias("overdue_amt"),
    )
    made = listings.groupBy("listing_id").agg(F.trunc(F.min("auditing_date"), "month").alias("made_month"))
    totals = [F.sum(c).alias(c) for c in ("instalments", "overdue", "due_amt", "overdue_amt")]
    return (
        per_loan.join(made, "listing_id", "left")
        .groupBy("made_month", "order_id")
        .agg(*totals)
        .select("made_month", "order_id", "instalments", "overdue", (F.col("overdue") / F.col("instalments")).alias("overdue_share"), "due_amt", "overdue_amt")
    )


VINTAGE_OVERDUE_SQL = """
WITH made AS (SELECT listing_id, min(auditing_date) AS made FROM listing_info GROUP BY listing_id)
SELECT CAST(date_trunc('month', made) AS DATE) AS made_month, order_id, count(*) AS instalments,
       count_if(repay_date = DATE '2200-01-01') AS overdue,
       count_if(repay_date = DATE '2200-01-01') / count(*) AS overdue_share, sum(due_amt) AS due_amt,
       coalesce(sum(due_amt) FILTER (repay_date = DATE '2200-01-01'), 0) AS overdue_amt
FROM user_repay_logs LEFT JOIN made USING (listing_id) GROUP BY ALL
"""
