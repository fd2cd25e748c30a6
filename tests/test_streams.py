"""Streaming jobs: arriving files are merged exactly, reruns resume, replays are no-ops."""

import datetime as dt
import os

import pyarrow.parquet as pq

from loancast.operators import behavior
from loancast.streaming.behavior import BehaviorStream
from loancast.streaming.profile import ProfileUpsertStream, snapshot_view
from tests.helpers import assert_matches_sql, assert_same_rows, duck


def _split_into_files(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_behavior_stream_counts_every_row(spark, sf0001, scratch):
    source = os.path.join(scratch, "actions")
    _split_into_files(f"{sf0001}/user_behavior_logs.parquet", source, 4)
    job = BehaviorStream(spark, source, os.path.join(scratch, "state"))
    job.run()
    assert_matches_sql(job.features.read(), sf0001, behavior.USER_BEHAVIOR_FEATURES_SQL)


def test_profile_upsert_keeps_latest_and_counts_late_snapshots(spark, scratch):
    source = os.path.join(scratch, "profiles")
    os.makedirs(source)
    schema = "user_id bigint, reg_mon string, gender string, age int, cell_province string, id_province string, id_city string, insertdate date"
    first = [(1, "2015-01", "m", 30, "p", "p", "c", dt.date(2018, 6, 1)), (2, "2016-01", "f", 25, "p", "p", "c", dt.date(2018, 1, 1))]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(source, "a"))
    job = ProfileUpsertStream(spark, os.path.join(source, "*"), os.path.join(scratch, "state"))
    job.run()
    late = [(1, "2014-01", "m", 29, "p", "p", "c", dt.date(2017, 1, 1)), (2, "2016-02", "f", 25, "p", "p", "c", dt.date(2018, 1, 1))]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(os.path.join(source, "b"))
    job.run()
    got = {r.user_id: r for r in snapshot_view(job.table.read()).collect()}
    assert got[1].reg_mon == "2015-01" and got[1].user_info_count == 2  # older snapshot counted, not kept
    assert got[2].reg_mon == "2016-02" and got[2].user_info_count == 2  # same day: the later arrival wins


def test_stream_and_batch_profile_agree(spark, odd, scratch):
    from loancast.plans import jobs
    from loancast.streaming.profile import latest_profile_upsert

    streamed = latest_profile_upsert(spark, odd)
    batch = jobs.latest_user_info(spark, odd).join(jobs.user_info_count(spark, odd), "user_id")
    assert_same_rows(streamed, batch.toPandas())
    assert duck(odd).sql("SELECT count(DISTINCT user_id) FROM user_info").fetchall()[0][0] == streamed.count()
