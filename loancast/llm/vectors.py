"""Vector tables: which rows can be compared, and meeting queries with data in bounded groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most data rows and most queries that one task compares at a time.
DATA_ROWS = 1 << 15
QUERY_ROWS = 1 << 13


def comparable(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) of the rows whose vector has only finite components, not all zero.

    Vectors of another length than most are left out too, since nothing can be
    said of their distance, and so are rows without an id.
    """
    rows = table.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id is not null")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length["length"] if length else 0))


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, 0))


def meet(data: DataFrame, queries: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare`` to the data and the queries of each ``shard``, a bounded part of both at a time.

    A shard with more rows than a task should hold is dealt by id into parts,
    and each part of its data meets each part of its queries once.
    """
    parts = lambda rows, most, name: rows.groupBy("shard").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    sizes = parts(data, DATA_ROWS, "data_parts").join(parts(queries, QUERY_ROWS, "query_parts"), "shard")

    def dealt(rows: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        rows = rows.join(sizes, "shard").withColumn(own, F.pmod(F.xxhash64("id"), own_parts).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1))).drop("data_parts", "query_parts")

    key = ["shard", "data_part", "query_part"]
    left = dealt(data, "data_part", "data_parts", "query_part", "query_parts")
    right = dealt(queries, "query_part", "query_parts", "data_part", "data_parts")
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(lambda a, b: compare(a, b), schema)
