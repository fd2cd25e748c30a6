"""Inputs and stages: CSV exports give the same forecast path, stale stages are rebuilt."""

import os
import shutil
from loancast.sources import stage
from tests.helpers import TABLES


def _as_csv(spark, src: str, dest: str) -> None:
    for t in TABLES:
        (
            spark.read.parquet(f"{src}/{t}.parquet")
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{dest}/{t}.csv")
        )


def test_stage_is_rebuilt_when_its_input_changes(spark, sf0001, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    shutil.copy(f"{sf0001}/train.parquet", f"{src}/train.parquet")
    key1 = stage.fingerprint(spark, [f"{src}/train.parquet"])
    first = stage.staged(spark, "probe", key1, lambda: spark.read.parquet(f"{src}/train.parquet").select("listing_id"))
    assert stage.fingerprint(spark, [f"{src}/train.parquet"]) == key1
    spark.read.parquet(f"{sf0001}/train.parquet").limit(10).coalesce(1).write.mode("overwrite").parquet(f"{src}/train2.parquet")
    os.remove(f"{src}/train.parquet")
    shutil.copytree(f"{src}/train2.parquet", f"{src}/train.parquet")
    key2 = stage.fingerprint(spark, [f"{src}/train.parquet"])
    assert key2 != key1
    second = stage.staged(spark, "probe", key2, lambda: spark.read.parquet(f"{src}/train.parquet").select("listing_id"))
    assert second.count() == 10 and first.count() > 10


def test_an_interrupted_stage_attempt_is_ignored(spark, scratch):
    key = "interrupted-" + os.path.basename(scratch)
    path = f"{stage.cache_root(spark)}/probe-{key}"
    # An attempt without Spark's success marker, as a crashed writer leaves it.
    spark.range(3).write.mode("overwrite").parquet(f"{path}/attempt-000000000000")
    os.remove(os.path.join(path.replace("file:", ""), "attempt-000000000000", "_SUCCESS"))
    out = stage.staged(spark, "probe", key, lambda: spark.range(5))
    assert out.count() == 5
    assert stage.staged(spark, "probe", key, lambda: spark.range(9)).count() == 5
