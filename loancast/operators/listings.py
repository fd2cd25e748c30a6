"""Loan attributes and per-borrower listing statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.functions.columns import ieee_divide
from loancast.operators.grouped import numeric_stats

LISTING_ATTRS = ["term", "rate", "principal"]


def principal_per_term():
    """Principal of one instalment; x/0 is signed infinity, 0/0 or null is null."""
    return ieee_divide(F.col("principal"), F.col("term"))


def user_listing_stats(listings: DataFrame, parts: tuple[str, ...] = ("term", "rate", "principal", "per_term")) -> DataFrame:
    """Per borrower statistics over all listing rows, in one aggregate.

    - term: ``user_listing_count`` (rows with a term), ``user_term_{mean,min,max,sum}``
    - rate: ``user_rate_{mean,min,max,var}``
    - principal: ``user_principal_{mean,min,max,var,sum}``
    - per_term: ``user_principal_per_term_{mean,min,max,var,sum}`` of principal/term
    """
    aggs = []
    if "term" in parts:
        aggs += [F.count("term").alias("user_listing_count")]
        aggs += numeric_stats(F.col("term"), "user_term", ["mean", "min", "max", "sum"], "bigint")
    if "rate" in parts:
        aggs += numeric_stats(F.col("rate"), "user_rate", ["mean", "min", "max", "var"])
    if "principal" in parts:
        aggs += numeric_stats(F.col("principal"), "user_principal", ["mean", "min", "max", "var", "sum"], "double")
    if "per_term" in parts:
        aggs += numeric_stats(principal_per_term(), "user_principal_per_term", ["mean", "min", "max", "var", "sum"], "double")
    return listings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*aggs)


def listing_attrs(listings: DataFrame) -> DataFrame:
    """``listing_id`` with term, rate and principal, one row per listing row."""
    return listings.where(F.col("listing_id").isNotNull()).select("listing_id", *LISTING_ATTRS)


USER_LISTING_STATS_SQL = """
SELECT user_id,
       CAST(count(term) AS BIGINT) AS user_listing_count,
       avg(term) AS user_term_mean, min(term) AS user_term_min, max(term) AS user_term_max,
       CAST(coalesce(sum(term), 0) AS BIGINT) AS user_term_sum,
       avg(rate) AS user_rate_mean, min(rate) AS user_rate_min, max(rate) AS user_rate_max,
       var_samp(rate) AS user_rate_var,
       avg(principal) AS user_principal_mean, min(principal) AS user_principal_min,
       max(principal) AS user_principal_max, var_samp(principal) AS user_principal_var,
       coalesce(sum(principal), 0) AS user_principal_sum,
       avg(r) AS user_principal_per_term_mean, min(r) AS user_principal_per_term_min,
       max(r) AS user_principal_per_term_max, var_samp(r) AS user_principal_per_term_var,
       coalesce(sum(r), 0) AS user_principal_per_term_sum
FROM (SELECT *, CASE WHEN term = 0 AND principal > 0 THEN 'Infinity'::DOUBLE
                     WHEN term = 0 AND principal < 0 THEN '-Infinity'::DOUBLE
                     WHEN term = 0 THEN NULL
                     ELSE principal / term END AS r
      FROM listing_info)
WHERE user_id IS NOT NULL
GROUP BY user_id
"""


def _part_sql(cols: list[str]) -> str:
    return f"SELECT user_id, {', '.join(cols)} FROM ({USER_LISTING_STATS_SQL})"


USER_TERM_STATS_SQL = _part_sql(["user_listing_count", "user_term_mean", "user_term_min", "user_term_max", "user_term_sum"])
USER_RATE_STATS_SQL = _part_sql(["user_rate_mean", "user_rate_min", "user_rate_max", "user_rate_var"])
USER_PRINCIPAL_STATS_SQL = _part_sql(
    ["user_principal_mean", "user_principal_min", "user_principal_max", "user_principal_var", "user_principal_sum"]
)
USER_INSTALMENT_STATS_SQL = _part_sql(
    [f"user_principal_per_term_{s}" for s in ("mean", "min", "max", "var", "sum")]
)
