"""Whether the loan tables agree with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loancast.functions.columns import paid_date, parse_amount

CHECKS = [
    *[f"{table}_{check}" for table in ("train", "test", "user_repay_logs") for check in ("loan_unknown", "borrower_differs")],
    "train_date_differs",
    "test_date_differs",
    "train_due_differs",
    "train_outcome_differs",
    "train_amount_differs",
]


def _verdicts(checks: dict[str, tuple[Column, Column]]) -> Column:
    """Name and failure of each check, null where it doesn't apply; given whether it applies and whether it fails."""
    return F.array(*[F.struct(F.lit(name).alias("check_name"), F.when(applies, fails).alias("failed")) for name, (applies, fails) in checks.items()])


def _against_listings(name: str, table: DataFrame, listings: DataFrame) -> DataFrame:
    known = listings.groupBy("listing_id").agg(F.max(F.struct("user_id", "auditing_date")).alias("listing"))
    found = F.col("listing").isNotNull()
    differs = lambda column: (found, ~F.col(f"row.{column}").eqNullSafe(F.col(f"listing.{column}")))
    checks = {f"{name}_loan_unknown": (F.lit(True), ~found), f"{name}_borrower_differs": differs("user_id")}
    if "auditing_date" in table.columns:
        checks[f"{name}_date_differs"] = differs("auditing_date")
    rows = table.select("listing_id", F.struct("*").alias("row")).join(known, "listing_id", "left")
    return rows.select(F.to_json("row").alias("row"), F.lit(1).cast("bigint").alias("n"), F.inline(_verdicts(checks)))


def _against_log(train: DataFrame, logs: DataFrame) -> DataFrame:
    """Training loans against the first instalments that the log has of them; one that fits is enough."""
    first = logs.where("order_id = 1").select("listing_id", *[F.col(c).alias(f"logged_{c}") for c in ("due_date", "due_amt", "repay_date", "repay_amt")]).distinct()
    rows = train.groupBy(*train.columns).agg(F.count("*").alias("n")).select("listing_id", F.struct(*train.columns).alias("row"), "n")
    paid, amount = paid_date("row.repay_date"), parse_amount("row.repay_amt")
    due = F.col("row.due_date")
    unpaid = (paid.isNull() | (paid > due)) & (F.col("logged_repay_date") > due)
    fits = {
        "due": (due == F.col("logged_due_date")) & (F.col("row.due_amt") == F.col("logged_due_amt")),
        "outcome": F.coalesce(paid == F.col("logged_repay_date"), F.lit(False)) | unpaid,
        "amount": amount == F.col("logged_repay_amt"),
    }
    best = rows.join(first, "listing_id").groupBy("row", "n").agg(*[F.max(F.coalesce(fit, F.lit(False))).alias(name) for name, fit in fits.items()])
    applies = {"due": F.lit(True), "outcome": F.lit(True), "amount": amount.isNotNull()}
    return best.select(F.to_json("row").alias("row"), "n", F.inline(_verdicts({f"train_{name}_differs": (applies[name], ~F.col(name)) for name in fits})))


def checked_rows(train: DataFrame, test: DataFrame, listings: DataFrame, logs: DataFrame) -> DataFrame:
    """Every row that a check applies to, as JSON: ``row``, how often it occurs (``n``), ``check_name``, ``failed``."""
    tables = {"train": train, "test": test, "user_repay_logs": logs}
    parts = [_against_listings(name, table, listings) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, [*parts, _against_log(train, logs)]).where("failed IS NOT NULL")


def check_counts(checked: DataFrame) -> DataFrame:
    """``check_name, rows_checked, rows_failed`` of every check, repeated rows counted each time."""
    names = checked.sparkSession.createDataFrame([(name, 0, False) for name in CHECKS], "check_name string, n bigint, failed boolean")
    return checked.select("check_name", "n", "failed").unionByName(names).groupBy("check_name").agg(
        F.sum("n").alias("rows_checked"), F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("rows_failed")
    )


_LISTING_CHECK_SQL = """
SELECT '{t}_loan_unknown' AS check_name, count(*) AS rows_checked, count_if(i.listing_id IS NULL) AS rows_failed FROM {t} t LEFT JOIN known i USING (listing_id)
UNION ALL SELECT '{t}_borrower_differs', count(*), count_if(t.user_id IS DISTINCT FROM i.user_id) FROM {t} t JOIN known i USING (listing_id)
"""
_DATE_CHECK_SQL = "SELECT '{t}_date_differs', count(*), count_if(t.auditing_date IS DISTINCT FROM i.auditing_date) FROM {t} t JOIN known i USING (listing_id)"
CROSS_TABLE_CHECKS_SQL = f"""
WITH known AS (SELECT DISTINCT ON (listing_id) * FROM listing_info), loan AS (
  SELECT *, row_number() OVER () AS r, TRY_STRPTIME(repay_date, '%Y-%m-%d')::DATE AS paid, TRY_CAST(trim(repay_amt) AS DOUBLE) AS amount FROM train
), fit AS (
  SELECT r, any_value(amount) AS amount, bool_or(t.due_date = g.due_date AND t.due_amt = g.due_amt) AS due,
         bool_or(coalesce(paid = g.repay_date, false) OR ((paid IS NULL OR paid > t.due_date) AND g.repay_date > t.due_date)) AS outcome,
         bool_or(coalesce(amount = g.repay_amt, false)) AS same_amount
  FROM loan t JOIN user_repay_logs g ON g.listing_id = t.listing_id AND g.order_id = 1 GROUP BY r
)
{" UNION ALL ".join(_LISTING_CHECK_SQL.format(t=t) for t in ("train", "test", "user_repay_logs"))}
UNION ALL {" UNION ALL ".join(_DATE_CHECK_SQL.format(t=t) for t in ("train", "test"))}
UNION ALL SELECT 'train_due_differs', count(*), count_if(NOT due) FROM fit
UNION ALL SELECT 'train_outcome_differs', count(*), count_if(NOT outcome) FROM fit
UNION ALL SELECT 'train_amount_differs', count(amount), count_if(amount IS NOT NULL AND NOT same_amount) FROM fit
"""
