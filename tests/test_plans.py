"""Plan shapes: no Python evaluation, pruned scans, partial aggregation, no windows for latest rows."""

from loancast.plans import features as feat
from loancast.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repay_history_is_jvm_only_pruned_and_partially_aggregated(spark, sf001):
    plan = _plan(jobs.user_repay_history(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "repay_amt" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.count("HashAggregate") >= 2


def test_latest_rows_use_an_aggregate_not_a_window(spark, sf001):
    plan = _plan(jobs.latest_user_info(spark, sf001))
    assert "Window" not in plan and ("SortAggregate" in plan or "HashAggregate" in plan)


def test_feature_table_has_no_cartesian_or_python(spark, sf001):
    plan = _plan(feat.feature_table(feat.LoanTables.read(spark, sf001)))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert bad not in plan


def test_filters_reach_the_scan(spark, sf001):
    df = jobs.labelled_loans(spark, sf001).where("user_id = 1")
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,1)]" in _plan(df)
