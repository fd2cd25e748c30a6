"""Properties over generated rows: pivots add up, forecasts stay in bounds, partitioning does not matter."""

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loancast.operators import behavior, drift, profiling, ranking, repay
from loancast.plans import features as feat

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

actions = st.lists(st.tuples(st.integers(1, 5), st.one_of(st.none(), st.integers(1, 4))), min_size=1, max_size=40)


@SETTINGS
@given(rows=actions)
def test_pivot_cells_add_up_to_the_count(spark, rows):
    logs = spark.createDataFrame(rows, "user_id bigint, behavior_type int")
    out = behavior.behavior_counts(logs, [1, 2, 3, 4]).collect()
    for r in out:
        cells = [r[f"behavior_type_{v}"] for v in (1, 2, 3, 4)]
        assert sum(c for c in cells if c is not None) == r.user_behavior_count
        assert all(c is None or c > 0 for c in cells)


log_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 6), st.integers(1, 12), st.integers(0, 60), st.integers(-5, 20), st.booleans()),
    min_size=1, max_size=40,
)


def _logs(spark, rows):
    base = dt.date(2018, 1, 1)
    data = [
        (u, 100 + l, o, base + dt.timedelta(days=d), float(o) * 2.5, dt.date(2200, 1, 1) if od else base + dt.timedelta(days=d - g), None)
        for u, l, o, d, g, od in rows
    ]
    return spark.createDataFrame(
        data, "user_id bigint, listing_id bigint, order_id int, due_date date, due_amt double, repay_date date, repay_amt double"
    )


@SETTINGS
@given(rows=log_rows, parts=st.integers(1, 7))
def test_repay_history_does_not_depend_on_partitioning(spark, rows, parts):
    logs = _logs(spark, rows)
    a = sorted(repay.user_repay_history(logs).collect())
    b = sorted(repay.user_repay_history(logs.repartition(parts)).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for f in x.__fields__:
            u, v = x[f], y[f]
            assert u == v or (isinstance(u, float) and abs(u - v) <= 1e-9 * max(1.0, abs(u)))


@SETTINGS
@given(ids=st.lists(st.integers(1, 30), min_size=1, max_size=20, unique=True), extra=st.integers(0, 5))
def test_listing_join_keeps_rows_when_listing_ids_are_unique(spark, ids, extra):
    loans = spark.createDataFrame([(1, i, dt.date(2018, 1, 1), dt.date(2018, 2, 1), 1.0) for i in ids] * (1 + extra % 2),
                                  "user_id bigint, listing_id bigint, auditing_date date, due_date date, due_amt double")
    listings = spark.createDataFrame([(1, i, dt.date(2018, 1, 1), 3, 5.0, 30.0) for i in ids[: len(ids) // 2 + 1]],
                                     "user_id bigint, listing_id bigint, auditing_date date, term int, rate double, principal double")
    assert feat.with_listing_attrs(loans, listings).count() == loans.count()


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), min_size=1, max_size=200), hot=st.integers(0, 150))
def test_exact_quartiles_match_linear_interpolation(spark, values, hot):
    data = values + [7] * hot  # a value repeated many times, as a skewed column has
    df = spark.createDataFrame([(1, 1, float(v)) for v in data], "user_id bigint, listing_id bigint, due_amt double")
    r = profiling.numeric_summary({"t": df}).where("column_name = 'due_amt'").collect()[0]
    expected = np.percentile(np.array(data, dtype=float), [25, 50, 75])
    assert [r.q25, r.q50, r.q75] == [float(e) for e in expected] or np.allclose([r.q25, r.q50, r.q75], expected, rtol=1e-12)


@pytest.fixture()
def many_partitions(spark):
    """Small tables stay in as many partitions as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exact_quartiles_across_partitions(spark, many_partitions):
    data = [float((i * 7919) % 1000) for i in range(20000)] + [3.0] * 5000
    df = spark.createDataFrame([(1, 1, v) for v in data], "user_id bigint, listing_id bigint, due_amt double")
    longs = profiling._long_values(df, "t").where("column_name = 'due_amt'")
    r = profiling.exact_quartiles(longs).collect()[0]
    assert np.allclose([r.q25, r.q50, r.q75], np.percentile(np.array(data), [25, 50, 75]), rtol=0, atol=0)


def test_row_numbers_and_running_totals_across_partitions(spark, many_partitions):
    df = spark.createDataFrame([((i * 37) % 501, i % 4 or None) for i in range(501)], "x int, m int")
    assert [r.row_number for r in ranking.with_row_number(df, F.col("x")).orderBy("x").collect()] == list(range(1, 502))
    rows = ranking.with_running_totals(df, ["m"], F.col("x")).orderBy("x").collect()
    assert [r.m_upto for r in rows] == np.cumsum([r.m or 0 for r in rows]).tolist()
    assert ranking.with_running_totals(df.limit(0), ["m"], F.col("x")).collect() == []


def _distance(a, b):
    """Largest difference between the shares of ``a`` and ``b`` at or below any threshold."""
    at = np.union1d(a, b)
    return max(abs((a <= x).mean() - (b <= x).mean()) for x in at)


def test_feature_drift_counts_gaps_and_distance(spark, many_partitions):
    rows = [("train", 1.0, None, 5.0), ("train", 2.0, None, float("inf")), ("train", None, None, 5.0), ("test", 2.0, 1.0, float("nan")), ("test", 3.0, 2.0, 5.0)]
    df = spark.createDataFrame(rows, "split string, `a/b` double, c double, d double")
    found = {r.feature: r[1:] for r in drift.feature_drift(df, ["a/b", "c", "d"]).collect()}
    assert found["a/b"] == (2, 2, 1 / 3, 0.0, 0.5)
    assert found["c"] == (0, 2, 1.0, 0.0, None)
    assert found["d"][:4] == (3, 1, 0.0, 0.5) and abs(found["d"][4] - 1 / 3) < 1e-12
