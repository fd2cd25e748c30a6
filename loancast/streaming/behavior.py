"""Per-borrower behaviour counts kept up to date from a stream of app actions.

State is one count per (borrower, behaviour type), null type included; the
feature table is its pivot. Late actions count like any other: nothing is
dropped, since every count is re-aggregated rather than windowed. The
automated account that dominates the log adds one state row per type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.operators.behavior import pivot_type_counts, type_counts
from loancast.streaming.repay import stream_root
from loancast.streaming.state import BucketedTable, run_until_caught_up, stream_table, touched

KEYS = ["user_id", "behavior_type"]


def type_partials(logs: DataFrame) -> DataFrame:
    return type_counts(logs)


def features_from_types(state: DataFrame, types: list) -> DataFrame:
    return pivot_type_counts(state, types)


class BehaviorStream:
    def __init__(self, spark: SparkSession, source: str, root: str):
        self.spark = spark
        self.source = source
        self.state = BucketedTable(spark, f"{root}/type_state", KEYS, ["user_id"])
        self.features = BucketedTable(spark, f"{root}/user_features", ["user_id"])
        self.checkpoint = f"{root}/checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.features.has(batch_id):
            return
        fresh = type_partials(batch).persist()
        try:
            self._apply(fresh, batch_id)
        finally:
            fresh.unpersist()

    def _apply(self, fresh: DataFrame, batch_id: int) -> None:
        if not self.state.has(batch_id):
            prev = self.state.latest_before(batch_id)
            old = self.state.read(prev, self.state.touched_buckets(fresh, prev)) if prev is not None else None
            before = touched(old, fresh, KEYS)
            both = fresh if before is None else before.unionByName(fresh)
            merged = both.groupBy(*KEYS).agg(F.sum("n").cast("bigint").alias("n"))
            seen = set(self.state.manifest(prev)["meta"].get("types", []))
            seen |= {r[0] for r in fresh.select("behavior_type").where(F.col("behavior_type").isNotNull()).distinct().collect()}
            self.state.commit(batch_id, merged, prev, {"types": sorted(seen)})
        types = self.state.manifest(batch_id)["meta"]["types"]
        pv = self.features.latest_before(batch_id)
        if pv is None or self.features.manifest(pv)["meta"].get("types") != types:
            # First batch, or a new behaviour type: every borrower's row gets the new column.
            self.features.commit(batch_id, features_from_types(self.state.read(batch_id), types), None, {"types": types})
            return
        users = fresh.select("user_id").distinct()
        state = self.state.read(batch_id, self.state.touched_buckets(users, batch_id))
        changed = features_from_types(touched(state, users, ["user_id"]), types)
        self.features.commit(batch_id, changed, pv, {"types": types})

    def run(self) -> None:
        logs = stream_table(self.spark, self.source, "user_behavior_logs")
        run_until_caught_up(logs, self.apply_batch, self.checkpoint)


def behavior_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-borrower behaviour counts after every action has streamed in."""
    source = f"{data_dir.rstrip('/')}/user_behavior_logs.parquet"
    job = BehaviorStream(spark, source, stream_root(spark, source, "behavior"))
    job.run()
    out = job.features.read()
    if out is None:
        out = features_from_types(type_partials(spark.read.parquet(source).limit(0)), [])
    return out
