"""Reports on arrears, returns, tags and consistency between the tables."""

import datetime
import math

import pytest

from loancast.operators import arrears, consistency, returns, tag_risk
from loancast.plans import jobs
from tests.helpers import assert_matches_sql

DAY = datetime.date.fromisoformat
LOG = "user_id bigint, listing_id bigint, order_id int, due_date date, due_amt double, repay_date date, repay_amt double"
LISTINGS = "user_id bigint, listing_id bigint, auditing_date date, term int, rate double, principal double"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.missed_payment_transitions, arrears.MISSED_PAYMENT_TRANSITIONS_SQL),
        (lambda *a: jobs.loan_returns(*a).drop("realised_rate"), returns.LOAN_RETURNS_SQL),
        (jobs.tag_default_risk, tag_risk.TAG_DEFAULT_RISK_SQL),
        (jobs.cross_table_checks, consistency.CROSS_TABLE_CHECKS_SQL),
    ],
    ids=["transitions", "returns", "tags", "checks"],
)
def test_reports_match_sql(spark, folder, job, sql, request):
    data = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data), data, sql)


def test_a_loan_misses_one_instalment_and_recovers(spark):
    paid = [("2018-03-01", "2018-03-03"), ("2018-04-01", "2018-04-01"), ("2018-05-01", "2200-01-01")]
    rows = [(1, 7, i, DAY(due), 10.0, DAY(day), 10.0) for i, (due, day) in enumerate(paid, 1)]
    found = arrears.missed_payment_transitions(spark.createDataFrame(rows + rows[:1], LOG)).orderBy("month").collect()
    assert [(r.month.month, r.missed_before, r.missed, r.loans, r.share) for r in found] == [(3, 0, 1, 1, 1.0), (4, 1, 0, 1, 1.0), (5, 0, 1, 1, 1.0)]


@pytest.mark.parametrize(
    ("payments", "rate"),
    [
        ([("2018-01-11", 1010.0)], 36.3368),
        ([("2018-01-11", 1000.0)], 0.0),
        ([("2018-01-01", 400.0), ("2018-01-02", 660.0)], 36_500 * 0.1),
        ([("2018-01-31", 500.0)], 36_500 * (0.5 ** (1 / 30) - 1)),
        ([("2018-01-01", 1000.0), ("2018-02-01", 50.0)], None),
        ([("2018-01-01", 900.0)], None),
        ([], None),
    ],
)
def test_realised_rate(spark, payments, rate):
    listing = spark.createDataFrame([(1, 7, DAY("2018-01-01"), 1, 12.0, 1000.0)] * 2, LISTINGS)
    rows = [(1, 7, 1, DAY("2018-02-01"), 10.0, DAY(day), amount) for day, amount in payments] or [(1, 7, 1, DAY("2018-02-01"), 10.0, DAY("2200-01-01"), None)]
    (found,) = returns.loan_returns(listing, spark.createDataFrame(rows, LOG)).collect()
    assert found.loans == 1 and found.repaid == sum(amount for _, amount in payments)
    assert found.realised_rate == (None if rate is None else pytest.approx(rate, abs=1e-4))


def test_rate_is_positive_exactly_when_more_came_back(spark, sf001):
    for r in jobs.loan_returns(spark, sf001).collect():
        assert r.realised_rate is None or (math.isfinite(r.realised_rate) and (r.realised_rate > 0) == (r.repaid > r.lent))


def test_failing_rows_are_written(spark, sf0001, scratch):
    counts = {r.check_name: r.rows_failed for r in jobs.cross_table_checks(spark, sf0001, f"{scratch}/failed").collect()}
    written = {r.check_name: r.n for r in spark.read.parquet(f"{scratch}/failed").groupBy("check_name").agg({"n": "sum"}).toDF("check_name", "n").collect()}
    assert set(counts) == set(consistency.CHECKS) and written == {name: n for name, n in counts.items() if n}
