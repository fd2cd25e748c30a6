"""Hand-worked cases: labels, repayment history, codes, latest rows, pivots, tags, forecast."""

import datetime as dt
import gzip
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loancast.functions.columns import ieee_divide, paid_date, repay_label
from loancast.operators import behavior, listings, profiling, repay, tags
from loancast.operators.latest import latest_rows
from loancast.operators.profile import coded_latest_profile, latest_user_info
from loancast.sources.tables import POSITION, MissingColumnError, conform, with_position

D = dt.date


def test_label_cases(spark):
    rows = [("2018-03-10", 0), ("2018-03-03", 7), ("\\N", -10), ("2018-03-20", -10), ("", -10), (None, -10), ("2018-02-30", -10)]
    df = spark.createDataFrame([(D(2018, 3, 10), r, e) for r, e in rows], "due_date date, repay_date string, expected int")
    got = df.select(repay_label("due_date", paid_date("repay_date")).alias("label"), "expected").collect()
    assert [r.label for r in got] == [r.expected for r in got]


def _logs(spark, user_rows):
    data = []
    for user, gaps in user_rows:
        for i, g in enumerate(gaps):
            due = D(2018, 5, 10)
            rd = D(2200, 1, 1) if g == "X" else due - dt.timedelta(days=g)
            data.append((user, 1000 + user, i + 1, due, 10.0, rd, None))
    return spark.createDataFrame(
        data,
        "user_id bigint, listing_id bigint, order_id int, due_date date, due_amt double, repay_date date, repay_amt double",
    )


def test_repay_history_cases(spark):
    logs = _logs(spark, [(1, [2, 4, "X"]), (2, ["X", "X"]), (3, [-3])])
    got = {r.user_id: r for r in repay.user_repay_history(logs).collect()}
    r = got[1]
    assert (r.user_id_overdue_0, r.user_id_overdue_1, r.user_id_overdue_rate) == (2, 1, 0.5)
    assert (r.user_repay_gap_date_mean, r.user_repay_gap_date_sum, r.user_repay_gap_date_max, r.user_repay_gap_date_var) == (3.0, 6, 4, 2.0)
    r = got[2]
    assert (r.user_id_overdue_0, r.user_id_overdue_1) == (0, 2) and r.user_id_overdue_rate == math.inf
    assert (r.user_repay_gap_date_mean, r.user_repay_gap_date_sum, r.user_repay_gap_date_max, r.user_repay_gap_date_var) == (None, 0, None, None)
    r = got[3]
    assert (r.user_id_overdue_0, r.user_id_overdue_1, r.user_id_overdue_rate) == (1, 0, 0.0)
    assert (r.user_repay_gap_date_mean, r.user_repay_gap_date_sum, r.user_repay_gap_date_max, r.user_repay_gap_date_var) == (-3.0, -3, -3, None)
    assert got[1].user_repay_count == 3 and got[1].user_repay_nunique == 1


def test_repay_history_missing_borrower_stays_null_after_join(spark):
    logs = _logs(spark, [(1, [2])])
    loans = spark.createDataFrame([(9, 5)], "user_id bigint, listing_id bigint")
    row = loans.join(repay.user_repay_history(logs), "user_id", "left").collect()[0]
    assert row.user_repay_count is None and row.user_id_overdue_0 is None and row.user_repay_gap_date_sum is None


def test_ieee_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)], "a double, b double")
    got = [r.q for r in df.select(ieee_divide("a", "b").alias("q")).collect()]
    assert got == [math.inf, -math.inf, None, None, 1.5]


def test_principal_per_term_infinite_mean_and_nan_variance(spark):
    df = spark.createDataFrame([(1, 1, 3, 5.0, 300.0), (1, 2, 0, 5.0, 100.0), (1, 3, None, None, 50.0)],
                               "user_id bigint, listing_id bigint, term int, rate double, principal double")
    r = listings.user_listing_stats(df).collect()[0]
    assert r.user_listing_count == 2 and r.user_term_sum == 3 and r.user_term_min == 0
    assert r["user_principal_per_term_mean"] == math.inf and r["user_principal_per_term_sum"] == math.inf
    assert math.isnan(r["user_principal_per_term_var"])
    assert r.user_rate_var == 0.0


def _positioned(spark, scratch, rows, schema):
    path = os.path.join(scratch, "snapshots.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return with_position(spark.read.parquet(path))


def test_latest_snapshot_ties_go_to_later_row(spark, scratch):
    schema = "user_id bigint, reg_mon string, gender string, age int, cell_province string, id_province string, id_city string, insertdate date"
    rows = [
        (1, "c10", "m", 30, "p", "p", "x", D(2018, 1, 1)),
        (1, "c9", "m", 30, "p", "p", "x", D(2018, 6, 1)),
        (1, "c2", "m", 30, "p", "p", "x", D(2018, 6, 1)),
        (2, "a", "f", 20, "p", "p", "x", None),
        (2, "b", "f", 20, "p", "p", "x", D(2019, 1, 1)),
    ]
    ui = _positioned(spark, scratch, rows, schema)
    latest = {r.user_id: r for r in latest_user_info(ui, with_count=True).collect()}
    assert latest[1].reg_mon == "c2" and latest[1].user_info_count == 3
    assert latest[2].reg_mon == "a" and latest[2].insertdate is None
    coded = {r.user_id: r for r in coded_latest_profile(ui).collect()}
    assert coded[1].reg_mon == 3  # codes over all snapshots: a=0, b=1, c10=2, c2=3, c9=4
    assert POSITION not in coded_latest_profile(ui).columns


def test_latest_rows_without_position_is_deterministic(spark):
    df = spark.createDataFrame([(1, "b", D(2018, 1, 1)), (1, "a", D(2018, 1, 1))], "k bigint, v string, d date")
    assert latest_rows(df, "k", "d", tiebreak=None).collect()[0].v == "b"


def test_behavior_pivot_holes_stay_null(spark):
    logs = spark.createDataFrame([(1, 1), (1, 1), (1, 3), (1, None), (2, None)], "user_id bigint, behavior_type int")
    got = {r.user_id: r for r in behavior.behavior_counts(logs, [1, 2, 3]).collect()}
    assert (got[1].user_behavior_count, got[1].behavior_type_1, got[1].behavior_type_2, got[1].behavior_type_3) == (3, 2, None, 1)
    assert got[2].user_behavior_count == 0 and got[2].behavior_type_1 is None
    pivot = behavior.behavior_pivot(logs, [1, 2, 3]).collect()
    assert [r.user_id for r in pivot] == [1]


def test_tag_split_keeps_empty_and_repeated_tokens(spark, scratch):
    rows = [(1, "a|b|a", D(2018, 1, 1)), (2, "a||", D(2018, 1, 1)), (3, "", D(2018, 1, 1)), (4, None, D(2018, 1, 1))]
    ut = _positioned(spark, scratch, rows, "user_id bigint, taglist string, insertdate date")
    got = {r.user_id: r for r in tags.latest_tag_lists(ut).collect()}
    assert got[1].taglist_len == 3 and got[1].tags == ["a", "b", "a"]
    assert got[2].tags == ["a", "", ""] and got[2].taglist_len == 3
    assert got[3].tags == [""] and got[3].taglist_len == 1
    assert got[4].tags is None and got[4].taglist_len is None


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(v, v, float(v)) for v in (1, 2, 3, 10)], "user_id bigint, listing_id bigint, due_amt double")
    r = profiling.numeric_summary({"t": df}).where("column_name = 'due_amt'").collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert r["count"] == 4 and r.min == 1.0 and r.max == 10.0


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "user_id bigint, listing_id bigint")
    with pytest.raises(MissingColumnError):
        conform(df, "train")


def test_nan_becomes_null_and_extras_are_kept(spark):
    df = spark.createDataFrame([(1, 2, 3, float("nan"), 5.0, 7)], "user_id bigint, listing_id bigint, term int, rate double, principal double, extra int")
    df = df.withColumn("auditing_date", F.lit(D(2018, 1, 1)))
    r = conform(df, "listing_info").collect()[0]
    assert r.rate is None and r.extra == 7


def test_shortfall_and_profiling_labels(spark):
    df = spark.createDataFrame(
        [(1, 1, D(2018, 3, 1), D(2018, 4, 1), 100.0, "2018-03-30", "90.5"), (2, 2, D(2018, 3, 1), D(2018, 4, 1), 100.0, "\\N", "\\N"),
         (3, 3, D(2018, 3, 1), D(2018, 4, 1), 100.0, "2018-04-01", "\\N")],
        "user_id bigint, listing_id bigint, auditing_date date, due_date date, due_amt double, repay_date string, repay_amt string",
    )
    got = {r.user_id: r for r in profiling.shortfall_labels(df).collect()}
    assert (got[1].label, got[1].mm) == (2, 9.5)
    assert (got[2].label, got[2].mm) == (-1, 0.0)
    assert (got[3].label, got[3].mm) == (0, None)
    dist = {r.label: (r["count"], r.r) for r in profiling.label_distribution(df).collect()}
    assert sum(c for c, _ in dist.values()) == 3 and abs(sum(r for _, r in dist.values()) - 1) < 1e-12
    assert pd.Series([r.mm for r in profiling.shortfall_distribution(df).collect()]).notna().all()


def test_text_tables_are_cast_leniently(spark):
    df = spark.createDataFrame([("1", "2", "2018-01-01", "x", "5.5", "y")], "user_id string, listing_id string, auditing_date string, term string, rate string, principal string")
    r = conform(df, "listing_info").collect()[0]
    assert (r.user_id, r.term, r.rate, r.principal) == (1, None, 5.5, None)


def test_sketch_distinct_counts_are_exact_when_small_and_close_when_large(spark):
    small = spark.createDataFrame([(1, i % 50) for i in range(500)], "user_id bigint, listing_id bigint")
    assert repay.approx_distinct_per_key(small, "user_id", "listing_id", "n").collect()[0].n == 50
    big = spark.range(200000).selectExpr("1 AS user_id", "id * 7919 AS listing_id")
    est = repay.approx_distinct_per_key(big, "user_id", "listing_id", "n").collect()[0].n
    assert abs(est - 200000) / 200000 < 0.05
