"""Borrower tags that go with unpaid first instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loancast.functions.columns import paid_date
from loancast.operators.tags import split_tags
from loancast.sources.tables import POSITION


def tags_when_made(train: DataFrame, user_taglist: DataFrame) -> DataFrame:
    """``listing_id, unpaid, tags`` of every training loan whose borrower had a tag list before.

    The latest list before the loan's day counts, of one day the row stored
    last. Repeated rows are one loan. A tag counts once; empty ones don't.
    """
    unpaid = F.coalesce(paid_date("repay_date") > F.col("due_date"), F.lit(True))
    loans = train.groupBy("listing_id").agg(F.max(F.struct("user_id", "auditing_date", unpaid.alias("unpaid"))).alias("loan"))
    asked = loans.select(F.col("loan.user_id").alias("user_id"), F.col("loan.auditing_date").alias("day"), "listing_id", "loan.unpaid")
    lists = user_taglist.where("taglist IS NOT NULL AND insertdate IS NOT NULL").groupBy("user_id", F.col("insertdate").alias("day"))
    lists = lists.agg(F.max(F.struct("insertdate", POSITION, "taglist")).alias("list"))
    before = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    known = asked.unionByName(lists, allowMissingColumns=True).select("listing_id", "unpaid", F.max("list").over(before).alias("list"))
    tags = F.array_distinct(F.filter(split_tags(F.col("list.taglist")), lambda tag: tag != ""))
    return known.where("unpaid IS NOT NULL AND list IS NOT NULL").select("listing_id", "unpaid", tags.alias("tags"))


def tag_default_risk(loans: DataFrame) -> DataFrame:
    """Loans, unpaid ones and their share per tag, and how many times the share of all ``loans`` that is."""
    unpaid = F.count_if("unpaid")
    everywhere = loans.agg(F.try_divide(unpaid, F.count("*"))).first()[0]
    by_tag = loans.select("unpaid", F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("loans"), unpaid.alias("unpaid"))
    share = F.col("unpaid") / F.col("loans")
    return by_tag.select("tag", "loans", "unpaid", share.alias("unpaid_share"), F.try_divide(share, F.lit(everywhere).cast("double")).alias("lift"))


TAG_DEFAULT_RISK_SQL = """
WITH loan AS (
  SELECT DISTINCT ON (listing_id) listing_id, user_id, auditing_date,
         coalesce(TRY_STRPTIME(repay_date, '%Y-%m-%d')::DATE > due_date, true) AS unpaid FROM train
), list AS (SELECT *, row_number() OVER () AS place FROM user_taglist WHERE taglist IS NOT NULL),
known AS (
  SELECT l.listing_id, any_value(l.unpaid) AS unpaid, arg_max(t.taglist, (t.insertdate, t.place)) AS taglist
  FROM loan l JOIN list t ON t.user_id = l.user_id AND t.insertdate < l.auditing_date GROUP BY l.listing_id
), tagged AS (SELECT DISTINCT listing_id, unpaid, unnest(string_split(taglist, '|')) AS tag FROM known)
SELECT tag, count(*) AS loans, count_if(unpaid) AS unpaid, count_if(unpaid) / count(*) AS unpaid_share,
       count_if(unpaid) / count(*) / nullif((SELECT count_if(unpaid) / count(*) FROM known), 0) AS lift
FROM tagged WHERE tag <> '' GROUP BY tag
"""
