"""How loans slip into arrears and recover, from one due day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missed_payment_transitions(logs: DataFrame) -> DataFrame:
    """Due days per month, missed instalments on the due day before, and missed ones on the day itself.

    An instalment is missed from its due day until the day it is paid. Falling
    due adds one and paying takes one off, so a running sum over a loan's days
    counts what is missed. Rows that are equal in every column count once.
    """
    changes = F.array(
        F.struct(F.col("due_date").alias("day"), F.lit(1).alias("due"), F.lit(1).alias("change")),
        F.struct(F.greatest("due_date", "repay_date").alias("day"), F.lit(0).alias("due"), F.lit(-1).alias("change")),
    )
    daily = logs.distinct().select("listing_id", F.inline(changes)).groupBy("listing_id", "day").agg(F.max("due").alias("due"), F.sum("change").alias("change"))
    days = Window.partitionBy("listing_id").orderBy("day")
    due_days = daily.select("listing_id", "day", "due", F.sum("change").over(days).alias("missed")).where("due = 1")
    moves = due_days.select(F.trunc("day", "month").alias("month"), F.coalesce(F.lag("missed").over(days), F.lit(0)).cast("bigint").alias("missed_before"), "missed")
    counts = moves.groupBy("month", "missed_before", "missed").agg(F.count("*").alias("loans"))
    # A few rows per month: one for each pair of missed counts.
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "missed_before")))


MISSED_PAYMENT_TRANSITIONS_SQL = """
WITH log AS (SELECT DISTINCT * FROM user_repay_logs), days AS (SELECT DISTINCT listing_id, due_date AS day FROM log),
counted AS (
  SELECT d.listing_id, d.day, count_if(l.repay_date > d.day) AS missed
  FROM days d JOIN log l ON l.listing_id = d.listing_id AND l.due_date <= d.day GROUP BY ALL
), moves AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month,
         coalesce(lag(missed) OVER (PARTITION BY listing_id ORDER BY day), 0) AS missed_before, missed FROM counted
)
SELECT month, missed_before, missed, count(*) AS loans, count(*) / sum(count(*)) OVER (PARTITION BY month, missed_before) AS share
FROM moves GROUP BY month, missed_before, missed
"""
