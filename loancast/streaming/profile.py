"""Merging arriving profile snapshots into a latest-snapshot table.

The table holds, per borrower, the latest snapshot (greatest ``insertdate``, a
null date latest of all, ties to the row stored later) with its ordering key,
and the number of snapshots seen. Stored order is the file's path, then the
place in it, whichever file was read first. An older snapshot arriving late adds
to the count but never replaces the kept row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.sources.tables import POSITION
from loancast.streaming.repay import stream_root
from loancast.streaming.state import BucketedTable, run_until_caught_up, stream_table, touched

PROFILE_COLUMNS = ["reg_mon", "gender", "age", "cell_province", "id_province", "id_city", "insertdate"]


def batch_latest(batch: DataFrame) -> DataFrame:
    """Per borrower in the batch: its latest snapshot with the arrival key, and its count."""
    payload = [c for c in batch.columns if c not in ("user_id", POSITION)]
    order = F.struct(
        F.col("insertdate").isNull().alias("null_date"),
        F.col("insertdate").alias("date"),
        F.col(POSITION).alias("pos"),
    )
    return (
        batch.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.struct(order.alias("k"), F.struct(*payload).alias("v"))).alias("best"),
            F.count(F.lit(1)).cast("bigint").alias("user_info_count"),
        )
    )


def merge_latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.max("best").alias("best"), F.sum("user_info_count").cast("bigint").alias("user_info_count")
    )


def snapshot_view(state: DataFrame) -> DataFrame:
    """The latest-snapshot table as columns: the raw row and ``user_info_count``."""
    fields = state.schema["best"].dataType["v"].dataType.fieldNames()
    return state.select("user_id", *[F.col(f"best.v.{f}").alias(f) for f in fields], "user_info_count")


class ProfileUpsertStream:
    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark = spark
        self.source = source
        self.table = BucketedTable(spark, f"{root}/latest_profile", ["user_id"])
        self.checkpoint = f"{root}/checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        prev = self.table.latest_before(batch_id)
        fresh = batch_latest(batch)
        old = self.table.read(prev, self.table.touched_buckets(fresh, prev)) if prev is not None else None
        before = touched(old, fresh, ["user_id"])
        merged = merge_latest(fresh if before is None else before.unionByName(fresh))
        self.table.commit(batch_id, merged, prev)

    def run(self) -> None:
        rows = stream_table(self.spark, self.source, "user_info", positions=True)
        run_until_caught_up(rows, self.apply_batch, self.checkpoint)


def latest_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's latest snapshot and snapshot count after every snapshot has arrived."""
    source = f"{data_dir.rstrip('/')}/user_info.parquet"
    job = ProfileUpsertStream(spark, source, stream_root(spark, source, "profile"))
    job.run()
    state = job.table.read()
    if state is None:
        empty = spark.read.parquet(source).limit(0)
        empty = empty.withColumn(POSITION, F.struct(F.lit("").alias("file"), F.lit(0).cast("bigint").alias("block"), F.lit(0).cast("bigint").alias("row")))
        state = batch_latest(empty)
    return snapshot_view(state)
