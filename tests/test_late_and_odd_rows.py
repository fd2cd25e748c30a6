"""Rows that arrive late, files that are replaced, and odd text, with rows made up for the tests."""

import datetime
import os

import pytest

from loancast.operators import profiling
from loancast.operators.tags import EmbeddingSettings, fit_embedding, tag_vectors, with_tag_vectors
from loancast.operators.vintage import VINTAGE_OVERDUE_SQL
from loancast.sources import ingest
from loancast.streaming import profile

DAY = datetime.date.fromisoformat
LOG = "user_id bigint, listing_id bigint, order_id int, due_date date, due_amt double, repay_date date, repay_amt double"


def instalments(spark, user, n, folder, name, months=1):
    rows = [(user, 10 * user + i % 2, i, DAY("2018-05-01"), 10.0, DAY("2018-04-29"), 10.0) for i in range(n)]
    spark.createDataFrame(rows, LOG).toPandas().to_parquet(f"{folder}/{name}", index=False)


def test_ties_between_snapshots_follow_stored_order(spark, scratch):
    import pandas as pd

    folder = f"{scratch}/user_info.parquet"
    os.mkdir(folder)
    for name, age in (("b", 40), ("a", 30)):
        row = {"user_id": 1, "reg_mon": "2018-01", "gender": "x", "age": age, "cell_province": "p", "id_province": "p", "id_city": "c", "insertdate": DAY("2018-05-01")}
        pd.DataFrame([row]).to_parquet(f"{folder}/{name}.parquet", index=False)
        found = profile.latest_profile_upsert(spark, scratch).first()
        assert found.age == 40
    assert found.user_info_count == 2


def test_summary_keeps_empty_columns_and_skips_nan_text(spark):
    table = spark.createDataFrame([(1, 5, None, "NaN"), (3, 6, None, "2.5")], "user_id bigint, listing_id bigint, due_amt double, repay_amt string")
    for exact in (True, False):
        rows = {r.column_name: r for r in profiling.numeric_summary({"train": table}, exact=exact).collect()}
        assert rows["due_amt"]["count"] == 0 and rows["due_amt"].q50 is None
        assert rows["user_id"]["count"] == 2
        assert rows["repay_amt"]["count"] == 1 and rows["repay_amt"].q50 == 2.5


def test_behaviour_types_are_not_limited(spark):
    from loancast.operators.behavior import behavior_counts

    logs = spark.range(1001).selectExpr("1L AS user_id", "CAST(id AS INT) AS behavior_type")
    assert len(behavior_counts(logs).columns) == 1003


def test_long_tag_lists_are_one_sentence(spark):
    latest = spark.createDataFrame([(1, [str(i % 7) for i in range(1500)])], "user_id bigint, tags array<string>")
    assert fit_embedding(latest, EmbeddingSettings(dimensions=4)).getMaxSentenceLength() == 1500


def test_rare_tags_give_no_vocabulary_and_zero_vectors(spark):
    latest = spark.createDataFrame([(1, ["a", "b"]), (2, None)], "user_id bigint, tags array<string>")
    model = fit_embedding(latest)
    assert model is None and tag_vectors(model).collect() == []
    assert {r.user_id: r.tag_vector for r in with_tag_vectors(model, latest).collect()} == {1: [0.0] * 100, 2: None}


def test_unusable_csv_rows_are_quarantined_with_a_reason(spark, scratch):
    head = "user_id,listing_id,auditing_date,due_date,due_amt,repay_date,repay_amt\n"
    rows = ["1,2,2018-01-01,2018-02-01,5,2018-01-30,5", "x,2,2018-01-01,2018-02-01,5,\\N,\\N", "1,,2018-01-01,2018-02-01,5,\\N,\\N", "1,2,2018-01-01,2018-02-01,5,soon,5", "1,2,2018-01-01,2018-02-01,5,\t,\\N"]
    with open(f"{scratch}/train.csv", "w") as f:
        f.write(head + "\n".join(rows) + "\n")
    counts = ingest.ingest_table(spark, scratch, "train", f"{scratch}/out", "csv").first()
    assert tuple(counts) == ("train", 5, 2, 3)
    reasons = [r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine/train").collect()]
    assert sorted(reasons) == ["listing_id missing", "repay_date unparsable", "user_id missing"]
