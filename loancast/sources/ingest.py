"""Ingesting the raw loan tables: typing, missing-value spellings, quarantine.

Each table is read by column name and cast to its typed form; a missing
required column stops the run. Rows that cannot be used are not dropped
silently: they are written to a quarantine table with the table name and the
reason, and the typed tables keep everything else, repeats included.

A row is quarantined when its ``user_id`` is missing, when its ``listing_id``
is missing in a table that has one, or when a training outcome field holds
text that is neither blank, ``\\N`` nor a valid value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.functions.columns import paid_date
from loancast.sources.tables import SCHEMAS, MissingColumnError, conform, read_raw

LOAN_TABLES = ["train", "test", "listing_info", "user_info", "user_behavior_logs", "user_repay_logs", "user_taglist"]


def _missing_text(c: Column) -> Column:
    return c.isNull() | c.rlike(r"\A\s*\z") | (c == "\\N")


def quarantine_reason(df: DataFrame, name: str) -> Column:
    """Why a raw row is unusable, or null when it is fine."""
    cols = dict(SCHEMAS[name])
    checks = [(F.col("user_id").try_cast("bigint").isNull(), "user_id missing")]
    if "listing_id" in cols:
        checks.append((F.col("listing_id").try_cast("bigint").isNull(), "listing_id missing"))
    if name == "train":
        rd, ra = F.col("repay_date").cast("string"), F.col("repay_amt").cast("string")
        checks.append((~_missing_text(rd) & paid_date(rd).isNull(), "repay_date unparsable"))
        checks.append((~_missing_text(ra) & F.trim(ra).try_cast("double").isNull(), "repay_amt unparsable"))
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Typed table with missing-value spellings normalised.

    In train, outcome text that is blank or ``\\N`` becomes null. Category text
    ``\\N`` elsewhere and the ``2200-01-01`` never-paid date stay as they are.
    """
    typed = conform(df, name)
    if name == "train":
        for c in ("repay_date", "repay_amt"):
            typed = typed.withColumn(c, F.when(_missing_text(F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c)))
    return typed


def ingest_table(spark: SparkSession, data_dir: str, name: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Type one table, write its kept and quarantined rows, and return its counts.

    The rows read are counted in the input and the others in what was written,
    so a row lost on the way would show.
    """
    raw = read_raw(spark, data_dir, name, fmt)
    missing = [c for c, _ in SCHEMAS[name] if c not in raw.columns]
    if missing:
        raise MissingColumnError(f"{name} lacks required columns {missing}")
    flagged = raw.withColumn("_reason", quarantine_reason(raw, name))
    typed_path, bad_path = f"{out_dir}/typed/{name}", f"{out_dir}/quarantine/{name}"
    normalise(flagged.where(F.col("_reason").isNull()).drop("_reason"), name).write.mode("overwrite").parquet(typed_path)
    flagged.where(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row"),
    ).write.mode("overwrite").parquet(bad_path)
    outcome = spark.read.parquet(typed_path).select(F.lit(False).alias("q")).unionByName(
        spark.read.parquet(bad_path).select(F.lit(True).alias("q"))
    )
    return outcome.agg(
        F.lit(raw.count()).cast("bigint").alias("rows_in"),
        F.count_if(~F.col("q")).cast("bigint").alias("rows_kept"),
        F.count_if(F.col("q")).cast("bigint").alias("rows_quarantined"),
    ).select(F.lit(name).alias("table_name"), "rows_in", "rows_kept", "rows_quarantined")


def ingest(spark: SparkSession, data_dir: str, out_dir: str, tables: list[str] = LOAN_TABLES, fmt: str = "parquet") -> DataFrame:
    """Ingest every loan table into ``out_dir``; one row of counts per table."""
    counts = [ingest_table(spark, data_dir, t, out_dir, fmt) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), counts)


def _ingest_sql(name: str) -> str:
    cols = dict(SCHEMAS[name])
    bad = ["user_id IS NULL"]
    if "listing_id" in cols:
        bad.append("listing_id IS NULL")
    if name == "train":
        bad.append(
            "(repay_date IS NOT NULL AND repay_date <> '\\N' AND trim(repay_date) <> '' AND TRY_STRPTIME(repay_date, '%Y-%m-%d') IS NULL)"
        )
        bad.append(
            "(repay_amt IS NOT NULL AND repay_amt <> '\\N' AND trim(repay_amt) <> '' AND TRY_CAST(trim(repay_amt) AS DOUBLE) IS NULL)"
        )
    cond = " OR ".join(bad)
    return (
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, "
        f"CAST(count_if(NOT ({cond})) AS BIGINT) AS rows_kept, CAST(count_if({cond}) AS BIGINT) AS rows_quarantined FROM {name}"
    )


# DuckDB statement of the ingest counts over views named like the tables.
LOAN_TABLES_INGEST_SQL = "\nUNION ALL\n".join(_ingest_sql(t) for t in LOAN_TABLES)
