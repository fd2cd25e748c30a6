"""Jobs against rows that were worked out by hand, on small tables made up here."""

import datetime
import os

import pandas as pd
import pytest
from loancast.plans import features as feat
from loancast.plans import jobs, tagging
from loancast.sources import stage

DAY = datetime.date.fromisoformat


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("loans"))
    made, due = DAY("2018-05-01"), DAY("2018-06-01")
    tables = {
        "train": ([(9 - i, i, made, due, 10.0 * i, "2018-05-30", "10") for i in range(7, 0, -1)] + [(1, 2, made, due, 20.0, "\\N", "NaN")], "user_id bigint, listing_id bigint, auditing_date date, due_date date, due_amt double, repay_date string, repay_amt string"),
        "test": ([(2, 20, DAY("2019-02-01"), DAY("2019-03-01"), 5.0), (8, 10, DAY("2019-02-02"), DAY("2019-03-02"), 7.0)], "user_id bigint, listing_id bigint, auditing_date date, due_date date, due_amt double"),
        "listing_info": ([(9 - i, i, made, 3, 10.0, 90.0) for i in range(1, 8)], "user_id bigint, listing_id bigint, auditing_date date, term int, rate double, principal double"),
        "user_info": ([(2, "2017-01", "b", 30, "\\N", "y", "z", DAY("2018-01-01")), (2, "2017-02", "a", 31, "x", "y", "z", DAY("2018-02-01")), (8, None, "b", 40, "x", "x", "q", None)], "user_id bigint, reg_mon string, gender string, age int, cell_province string, id_province string, id_city string, insertdate date"),
        "user_taglist": ([(2, "1|2|", DAY("2018-01-01")), (2, "1|2|3|4", DAY("2017-01-01")), (8, None, DAY("2018-01-01"))], "user_id bigint, taglist string, insertdate date"),
        "user_behavior_logs": ([(2, datetime.datetime(2018, 1, 1), 3), (2, datetime.datetime(2018, 1, 1), None)], "user_id bigint, behavior_time timestamp, behavior_type int"),
        "user_repay_logs": ([(2, 7, 1, due, 70.0, due, 70.0)], "user_id bigint, listing_id bigint, order_id int, due_date date, due_amt double, repay_date date, repay_amt double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def test_previews_hold_the_smallest_loans(spark, folder):
    rows = jobs.preview_rows(spark, folder).collect()
    assert sorted((r.table_name, r.listing_id, r.user_id, r.repay_date) for r in rows) == [
        ("test", 10, 8, None), ("test", 20, 2, None), ("train", 1, 8, "2018-05-30"), ("train", 2, 1, "\\N"), ("train", 2, 7, "2018-05-30"), ("train", 3, 6, "2018-05-30"), ("train", 4, 5, "2018-05-30"),
    ]
    profile = {(r.section, r.table_name, r.item): r.value for r in jobs.data_profile(spark, folder).collect()}
    assert profile["preview", "train", "3.user_id"] == "6" and ("preview", "train", "5.user_id") not in profile
    assert profile["shape", "train", "table.n_rows"] == "8" and profile["overlap", "train,test", "users.users_in_both"] == "2"


def test_shapes_and_counts(spark, folder):
    shapes = {r.table_name: (r.n_rows, r.n_columns, r.column_names[-1]) for r in jobs.table_shape(spark, folder).collect()}
    assert shapes == {"train": (8, 7, "repay_amt"), "test": (2, 5, "due_amt")}
    assert {tuple(r) for r in jobs.approx_key_cardinality(spark, folder).collect()} == {("train", 8, 7), ("test", 2, 2)}
    assert tagging.tag_max_length(spark, folder).collect() == [(3,)]
    assert {r.table_name: r.rows_quarantined for r in jobs.loan_tables_ingest(spark, folder).collect()} == dict.fromkeys(["train", "test", "listing_info", "user_info", "user_behavior_logs", "user_repay_logs", "user_taglist"], 0)


def test_profiles_join_coded(spark, folder):
    found = {r.listing_id: r for r in jobs.profile_features(spark, folder).where("split = 'test'").collect()}
    assert tuple(found[20])[3:11] == (1, 0, 31, 1, 1, 1, DAY("2018-02-01"), 2)
    assert tuple(found[10])[3:11] == (None, 1, 40, 1, 0, 0, None, 1)


def test_tag_features_come_from_the_latest_list(spark, folder):
    found = {r.user_id: (r.user_insertdate_count, r.taglist_len, r.tag_vector) for r in tagging.tag_features(spark, folder).collect()}
    assert found == {2: (2, 3, [0.0] * 100), 8: (1, None, None)}


def test_the_log_is_read_once_for_both_records(spark, folder):
    plan = feat.feature_table(feat.LoanTables.read(spark, folder))._jdf.queryExecution().executedPlan().toString()
    assert "user_repay_logs" not in plan and plan.count("repay-pairs") == 2


def test_changed_files_change_the_digest(spark, scratch):
    one = f"{scratch}/t.parquet"
    assert stage.files_digest(spark, one)[0] == 0
    pd.DataFrame({"a": [1]}).to_parquet(one)
    before = stage.files_digest(spark, one)
    os.utime(one, (1_500_000_000, 1_500_000_000))
    assert before[0] == 1 and stage.files_digest(spark, one) != before == before
