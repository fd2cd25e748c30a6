"""Typed readers for the seven loan tables.

Tables are read by column name, never by position: required columns are cast to
their declared types, extra columns are kept, and a missing required column is
an error. NaN doubles become null. Text that carries meaning as text stays text:
the training outcome columns (``\\N`` means unpaid), ``\\N`` in profile
categories, and the ``2200-01-01`` never-paid date of the repayment log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.functions.columns import nan_to_null

# Required columns of each table and their Spark types, in stored order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "train": [
        ("user_id", "bigint"),
        ("listing_id", "bigint"),
        ("auditing_date", "date"),
        ("due_date", "date"),
        ("due_amt", "double"),
        ("repay_date", "string"),
        ("repay_amt", "string"),
    ],
    "test": [
        ("user_id", "bigint"),
        ("listing_id", "bigint"),
        ("auditing_date", "date"),
        ("due_date", "date"),
        ("due_amt", "double"),
    ],
    "listing_info": [
        ("user_id", "bigint"),
        ("listing_id", "bigint"),
        ("auditing_date", "date"),
        ("term", "int"),
        ("rate", "double"),
        ("principal", "double"),
    ],
    "user_info": [
        ("user_id", "bigint"),
        ("reg_mon", "string"),
        ("gender", "string"),
        ("age", "int"),
        ("cell_province", "string"),
        ("id_province", "string"),
        ("id_city", "string"),
        ("insertdate", "date"),
    ],
    "user_taglist": [
        ("user_id", "bigint"),
        ("taglist", "string"),
        ("insertdate", "date"),
    ],
    "user_behavior_logs": [
        ("user_id", "bigint"),
        ("behavior_time", "timestamp"),
        ("behavior_type", "int"),
    ],
    "user_repay_logs": [
        ("user_id", "bigint"),
        ("listing_id", "bigint"),
        ("order_id", "int"),
        ("due_date", "date"),
        ("due_amt", "double"),
        ("repay_date", "date"),
        ("repay_amt", "double"),
    ],
}

# Column carrying a row's position in the stored files: a struct of the file
# path, the split's byte offset and the row's place in it. Later rows win ties.
POSITION = "_src_pos"


class MissingColumnError(ValueError):
    """A table lacks a column that the jobs need."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def with_position(df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Add each row's stored position, for "later row wins" ties.

    Parquet exposes the row index within its file. Other formats use the
    split's byte offset and the row's place within the split, which orders
    rows the same way.
    """
    if fmt == "parquet":
        pos = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.lit(0).cast("bigint").alias("block"),
            F.col("_metadata.row_index").alias("row"),
        )
    else:
        pos = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
    return df.withColumn(POSITION, pos)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a raw table to its typed form by column name, keeping extra columns."""
    spec = SCHEMAS[name]
    missing = [c for c, _ in spec if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{name} lacks required columns {missing}")
    kinds = dict(spec)
    out = []
    for c in df.columns:
        if c in kinds:
            stored = df.schema[c].dataType.simpleString()
            # Text (a CSV export) is parsed leniently: bad text becomes null
            # instead of failing the job under ANSI mode.
            typed = F.col(c).try_cast(kinds[c]) if stored == "string" and kinds[c] != "string" else F.col(c).cast(kinds[c])
            if kinds[c] == "double":
                typed = nan_to_null(typed)
            out.append(typed.alias(c))
        else:
            dtype = df.schema[c].dataType.simpleString()
            out.append(nan_to_null(F.col(c)).alias(c) if dtype in ("double", "float") else F.col(c))
    return df.select(*out)


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table as stored (Parquet, or CSV with a header, every field as text)."""
    path = table_path(data_dir, name, fmt)
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    return spark.read.parquet(path)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    positions: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one loan table, typed by column name.

    With ``positions`` the result also carries ``_src_pos``, the stored order
    that breaks ties between snapshots of one day.
    """
    raw = read_raw(spark, data_dir, name, fmt)
    if positions:
        raw = with_position(raw, fmt)
    return conform(raw, name)
