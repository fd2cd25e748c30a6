"""Intermediate tables of the corpus jobs, written once under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loancast.sources import workspace

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def with_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as it is, in a session that hands Python at most 1,000 rows at a time.

    Whole documents are kilobytes each, so the default of 10,000 rows takes
    hundreds of megabytes in every task. A smaller setting is left alone.
    """
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_SETTING, str(TEXTS_PER_BATCH))
    return texts


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Later steps then start from files: nothing upstream runs twice, the size is
    known to the planner, and a lost executor costs a re-read.
    """
    spark = df.sparkSession
    path = workspace.run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
