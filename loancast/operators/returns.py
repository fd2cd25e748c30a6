"""The return that lenders earned on loans that have fully fallen due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loancast.functions.columns import OVERDUE_SENTINEL

# Growth per day, as a logarithm, is looked for within these bounds, and halving
# them so often leaves no more than the precision of a double.
WIDEST, HALVINGS = 64.0, 110


def daily_growth(lent: Column, payments: Column) -> Column:
    """The logarithm of daily growth at which ``payments`` (day, amount) are worth ``lent`` on day 0.

    Null unless exactly one growth fits: something is paid after day 0, what is
    paid on day 0 doesn't cover the loan yet, and nothing is taken back.
    """
    worth = lambda growth: F.aggregate(payments, F.lit(0.0), lambda total, p: total + p.amount * F.exp(-growth * p.day))
    at_once = F.aggregate(payments, F.lit(0.0), lambda total, p: total + F.when(p.day == 0, p.amount).otherwise(0.0))
    one_fits = F.exists(payments, lambda p: (p.day > 0) & (p.amount > 0)) & (at_once < lent) & ~F.exists(payments, lambda p: p.amount < 0)

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds.low + bounds.high) / 2
        more = worth(middle) > lent
        return F.struct(F.when(more, middle).otherwise(bounds.low).alias("low"), F.when(more, bounds.high).otherwise(middle).alias("high"))

    start = F.struct(F.lit(-WIDEST).alias("low"), F.lit(WIDEST).alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve)
    # The first middle is 0, so growth above 0 is found exactly if more came back than was lent.
    return F.when(one_fits, F.when(worth(F.lit(0.0)) == lent, 0.0).otherwise(found.high))


def loan_returns(listings: DataFrame, logs: DataFrame) -> DataFrame:
    """Loans, amounts, stated and realised yearly rate (percent) by month made and term.

    A loan takes part once its last instalment is in ``logs``. Payments are
    summed up by their days after the loan, a few hundred per month and term, and
    the realised rate is 36,500 times the daily rate that makes them worth what
    was lent.
    """
    columns = F.struct("auditing_date", "term", "rate", "principal")
    loans = listings.where("term > 0 AND principal > 0").groupBy("listing_id").agg(F.max(columns).alias("l")).select("listing_id", "l.*")
    paid = (F.col("repay_date") != F.lit(OVERDUE_SENTINEL)) & F.col("repay_amt").isNotNull()
    last = logs.groupBy("listing_id", F.col("order_id").alias("term")).agg(F.count("*").alias("rows"))
    due = loans.join(last, ["listing_id", "term"]).select("listing_id", F.trunc("auditing_date", "month").alias("made_month"), "auditing_date", "term", "rate", "principal")
    payments = logs.where(paid).distinct().select("listing_id", "repay_date", "repay_amt")
    day = F.greatest(F.datediff("repay_date", "auditing_date"), F.lit(0))
    daily = due.join(payments, "listing_id").groupBy("made_month", "term", day.alias("day")).agg(F.sum("repay_amt").alias("amount"))
    flows = daily.groupBy("made_month", "term").agg(F.sort_array(F.collect_list(F.struct("day", "amount"))).alias("payments"))
    rated = F.when(F.col("rate").isNotNull(), F.col("principal"))
    groups = due.groupBy("made_month", "term").agg(
        F.count("*").alias("loans"), F.sum("principal").alias("lent"), F.try_divide(F.sum(F.col("rate") * F.col("principal")), F.sum(rated)).alias("stated_rate")
    )
    payments = F.coalesce("payments", F.array().cast("array<struct<day: int, amount: double>>"))
    return groups.join(flows, ["made_month", "term"], "left").select(
        "made_month",
        "term",
        "loans",
        "lent",
        F.aggregate(payments, F.lit(0.0), lambda total, p: total + p.amount).alias("repaid"),
        "stated_rate",
        (F.expm1(daily_growth(F.col("lent"), payments)) * 36_500).alias("realised_rate"),
    )


# All columns but the realised rate, which no statement gives in closed form.
LOAN_RETURNS_SQL = """
WITH loans AS (
  SELECT DISTINCT ON (listing_id) * FROM listing_info i WHERE term > 0 AND principal > 0
  AND EXISTS (FROM user_repay_logs g WHERE g.listing_id = i.listing_id AND g.order_id = i.term)
), paid AS (
  SELECT listing_id, sum(repay_amt) AS repaid FROM (SELECT DISTINCT * FROM user_repay_logs)
  WHERE repay_amt IS NOT NULL AND repay_date <> DATE '2200-01-01' GROUP BY listing_id
)
SELECT CAST(date_trunc('month', auditing_date) AS DATE) AS made_month, term, count(*) AS loans, sum(principal) AS lent,
       coalesce(sum(repaid), 0) AS repaid, sum(rate * principal) / sum(principal) FILTER (rate IS NOT NULL) AS stated_rate
FROM loans LEFT JOIN paid USING (listing_id) GROUP BY ALL
"""
