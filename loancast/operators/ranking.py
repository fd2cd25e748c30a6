"""Numbering and summing up rows in sorted order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loancast.sources import workspace

# monotonically_increasing_id holds the partition above this many bits, and the
# row's place in its partition below them.
_PLACE_BITS = 33


def _sorted_parts(df: DataFrame, order: tuple[Column, ...]) -> DataFrame:
    """``df`` range-partitioned and sorted, with its partition (_part) and its place there (_place).

    The sorted table is written to the shared folder, so that every use of it
    sees the same partitions.
    """
    path = workspace.run_dir(df.sparkSession, "sorted")
    place = F.monotonically_increasing_id()
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).write.parquet(path)
    return df.sparkSession.read.parquet(path).withColumns(
        {"_part": F.shiftright("_place", _PLACE_BITS), "_place": F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)}
    )


def _with_earlier_parts(placed: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add the total of each of ``sums`` over all earlier partitions: one small row per partition."""
    before, starts = [0] * len(sums), []
    for part, *own in sorted(placed.groupBy("_part").agg(*[c.cast("bigint").alias(n) for n, c in sums.items()]).collect()):
        starts.append((part, *before))
        before = [a + b for a, b in zip(before, own)]
    start = placed.sparkSession.createDataFrame(starts, ", ".join(["_part bigint", *[f"{n} bigint" for n in sums]]))
    return placed.join(F.broadcast(start), "_part")


def with_row_number(df: DataFrame, *order: Column, name: str = "row_number") -> DataFrame:
    """Add each row's number from 1 in ``order``; ties are numbered in no set order."""
    placed = _with_earlier_parts(_sorted_parts(df, order), {"_before": F.count("*")})
    return placed.select(*df.columns, (F.col("_place") + F.col("_before") + 1).alias(name))


def with_running_totals(df: DataFrame, columns: list[str], *order: Column) -> DataFrame:
    """Add ``<column>_upto``: the sum of a whole-number column over the rows up to and including each one."""
    placed = _with_earlier_parts(_sorted_parts(df, order), {f"_before_{c}": F.coalesce(F.sum(c), F.lit(0)) for c in columns})
    upto = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(*df.columns, *[(F.coalesce(F.sum(c).over(upto), F.lit(0)) + F.col(f"_before_{c}")).alias(f"{c}_upto") for c in columns])
