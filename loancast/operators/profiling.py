"""Profiling reports over the train and test loan tables.

Each report is a DataFrame with one row per table (or per value), computed in a
single aggregate per table. Exact reports have approximate twins built from
mergeable sketches, for tables too large to count exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loancast.functions.columns import PROFILE_UNPAID_LABEL, paid_date, parse_amount, repay_label
from loancast.operators.ranking import with_running_totals

QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def numeric_columns(df: DataFrame, table: str) -> list[tuple[str, Column]]:
    """The summarised columns: ids and amount due, plus the parsed amount paid of train."""
    cols = [("user_id", F.col("user_id")), ("listing_id", F.col("listing_id")), ("due_amt", F.col("due_amt"))]
    if table == "train" and "repay_amt" in df.columns:
        cols.append(("repay_amt", parse_amount("repay_amt")))
    return cols


def _long_values(df: DataFrame, table: str) -> DataFrame:
    cols = numeric_columns(df, table)
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), c.cast("double").alias("x")) for n, c in cols])
    return df.select(F.lit(table).alias("table_name"), F.inline(pairs))


def exact_quartiles(longs: DataFrame) -> DataFrame:
    """Exact interpolated quartiles per (table_name, column_name), without sorting a column in one task.

    The p-quantile lies at position p*(n-1) of the sorted values. Equal values
    are counted first, and the counts summed up in order across partitions; a
    rank's value is the smallest one whose running count exceeds it.
    """
    group = ["table_name", "column_name"]
    counted = longs.where("x IS NOT NULL").groupBy(*group, "x").agg(F.count("*").alias("m"))
    ranked = with_running_totals(counted, ["m"], *[F.col(c) for c in [*group, "x"]])
    # One row per summarised column.
    sizes = ranked.groupBy(*group).agg(F.min(F.col("m_upto") - F.col("m")).alias("before"), F.sum("m").alias("n"))
    upto = F.col("m_upto") - F.col("before")

    def quartile(p: float) -> Column:
        position = F.lit(p) * (F.col("n") - 1)
        low, high = [F.min(F.when(upto > rank, F.col("x"))) for rank in (F.floor(position), F.ceil(position))]
        return F.when(low == high, low).otherwise(low + (position - F.floor(position)) * (high - low))

    quartiles = ranked.join(F.broadcast(sizes), group).groupBy(*group, "n").agg(*[quartile(p).alias(name) for name, p in QUANTILES.items()])
    return quartiles.drop("n")


def numeric_summary(tables: dict[str, DataFrame], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column.

    Exact quartiles interpolate linearly between ranks (position p*(n-1)) and
    come from ``exact_quartiles``, which never gathers a column into one task.
    With ``exact=False`` the quartiles are ``percentile_approx`` values: stored
    values within n/``accuracy`` of the rank, from one bounded sketch.
    """
    longs = _union([_long_values(df, t) for t, df in tables.items()])
    statistics = [
        F.count("x").cast("bigint").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    ]
    if not exact:
        statistics.append(F.percentile_approx("x", list(QUANTILES.values()), accuracy).alias("_q"))
    summary = longs.groupBy("table_name", "column_name").agg(*statistics)
    if exact:
        summary = summary.join(exact_quartiles(longs), ["table_name", "column_name"], "left")
    else:
        summary = summary.withColumns({name: F.col("_q")[i].cast("double") for i, name in enumerate(QUANTILES)})
    return summary.select("table_name", "column_name", "count", "mean", "std", "min", *QUANTILES, "max")


def key_cardinality(tables: dict[str, DataFrame], exact: bool = True, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct borrowers and loans per table; theta-sketch estimates when not exact.

    The sketch is exact below 2^``lg_nom_entries`` distinct values and has about
    1/sqrt(2^``lg_nom_entries``) relative error above.
    """

    def distinct(c: str) -> Column:
        if exact:
            return F.countDistinct(c)
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries)), F.lit(0))

    return _union(
        [
            df.agg(distinct("user_id").cast("bigint").alias("users"), distinct("listing_id").cast("bigint").alias("listings"))
            .select(F.lit(t).alias("table_name"), "users", "listings")
            for t, df in tables.items()
        ]
    )


def date_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Earliest and latest loan date and due date per table."""
    return _union(
        [
            df.agg(
                F.min("auditing_date").alias("min_auditing_date"),
                F.max("auditing_date").alias("max_auditing_date"),
                F.min("due_date").alias("min_due_date"),
                F.max("due_date").alias("max_due_date"),
            ).select(F.lit(t).alias("table_name"), "*")
            for t, df in tables.items()
        ]
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, number of stored columns and their names per table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(t).alias("table_name"),
                F.col("n_rows").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
                F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
            )
            for t, df in tables.items()
        ]
    )


def amount_by_listing_day(train: DataFrame) -> DataFrame:
    """Sum of ``due_amt`` per loan and repayment day; unpaid rows form a null-day group."""
    return (
        train.select("listing_id", paid_date("repay_date").alias("repay_date"), "due_amt")
        .groupBy("listing_id", "repay_date")
        .agg(F.sum("due_amt").alias("repay_amt"))
    )


def shortfall_labels(train: DataFrame) -> DataFrame:
    """Profiling label (-1 unpaid) and shortfall ``mm`` of the paid amount below the amount due."""
    paid = paid_date("repay_date")
    return train.select(
        "user_id",
        "listing_id",
        repay_label("due_date", paid, PROFILE_UNPAID_LABEL).alias("label"),
        F.when(paid.isNotNull(), F.col("due_amt") - parse_amount("repay_amt")).otherwise(F.lit(0.0)).alias("mm"),
    )


def label_distribution(train: DataFrame) -> DataFrame:
    """Training loans per profiling label, as counts and shares of all train rows."""
    counts = shortfall_labels(train).groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct label (a few dozen days), so the total is a small window.
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", F.col("count").cast("bigint"), (F.col("count") / total).alias("r"))


def shortfall_distribution(train: DataFrame) -> DataFrame:
    """Training loans per exact shortfall value; null shortfalls are left out."""
    return (
        shortfall_labels(train)
        .where(F.col("mm").isNotNull())
        .groupBy("mm")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


PREVIEW_COLUMNS = ["user_id", "listing_id", "auditing_date", "due_date", "due_amt", "repay_date", "repay_amt"]


def preview_rows(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``listing_id`` per table."""
    frames = []
    for t, df in tables.items():
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in PREVIEW_COLUMNS]
        # The other columns only settle ties.
        top = df.select(*cols).orderBy(*[F.asc_nulls_last(c) for c in ("listing_id", *PREVIEW_COLUMNS)]).limit(n)
        frames.append(top.select(F.lit(t).alias("table_name"), *PREVIEW_COLUMNS))
    return _union(frames)


def user_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct borrowers present in both tables."""
    both = train.select("user_id").where(F.col("user_id").isNotNull()).intersect(test.select("user_id"))
    return both.agg(F.count(F.lit(1)).cast("bigint").alias("users_in_both"))


def data_profile(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every profiling report as one long table: ``section, table_name, item, value``.

    Values are text so that reports of different shapes fit one table.
    """
    tables = {"train": train, "test": test}

    def melt(section: str, df: DataFrame, table: Column, item: Column, values: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            table.alias("table_name"),
            F.inline(
                F.array(
                    *[F.struct(F.concat_ws(".", item, F.lit(v)).alias("item"), F.col(v).cast("string").alias("value")) for v in values]
                )
            ),
        )

    shape = table_shape(tables).withColumn("column_names", F.concat_ws(",", "column_names"))
    summary = numeric_summary(tables)
    parts = [
        melt("shape", shape, F.col("table_name"), F.lit("table"), ["n_rows", "n_columns", "column_names"]),
        melt("summary", summary, F.col("table_name"), F.col("column_name"), ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        melt("keys", key_cardinality(tables), F.col("table_name"), F.lit("distinct"), ["users", "listings"]),
        melt("dates", date_ranges(tables), F.col("table_name"), F.lit("range"),
             ["min_auditing_date", "max_auditing_date", "min_due_date", "max_due_date"]),
        melt("overlap", user_overlap(train, test), F.lit("train,test"), F.lit("users"), ["users_in_both"]),
        melt("labels", label_distribution(train), F.lit("train"), F.col("label").cast("string"), ["count", "r"]),
        melt("shortfall", shortfall_distribution(train), F.lit("train"), F.col("mm").cast("string"), ["count"]),
        melt("amount_by_listing_day", amount_by_listing_day(train).agg(F.count(F.lit(1)).alias("groups")),
             F.lit("train"), F.lit("listing_day"), ["groups"]),
        melt("preview", preview_rows(tables).withColumn("_i", F.col("listing_id").cast("string")), F.col("table_name"),
             F.col("_i"), ["user_id", "auditing_date", "due_date", "due_amt", "repay_date", "repay_amt"]),
    ]
    return _union(parts)


# DuckDB statements of the exact reports, over views named train and test.
NUMERIC_SUMMARY_SQL = """
WITH v AS (
  SELECT 'train' AS table_name, 'user_id' AS column_name, CAST(user_id AS DOUBLE) AS x FROM train
  UNION ALL SELECT 'train', 'listing_id', CAST(listing_id AS DOUBLE) FROM train
  UNION ALL SELECT 'train', 'due_amt', due_amt FROM train
  UNION ALL SELECT 'train', 'repay_amt', TRY_CAST(CASE WHEN trim(repay_amt) IN ('', '\\N') THEN NULL ELSE trim(repay_amt) END AS DOUBLE) FROM train
  UNION ALL SELECT 'test', 'user_id', CAST(user_id AS DOUBLE) FROM test
  UNION ALL SELECT 'test', 'listing_id', CAST(listing_id AS DOUBLE) FROM test
  UNION ALL SELECT 'test', 'due_amt', due_amt FROM test)
SELECT table_name, column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY table_name, column_name
"""

KEY_CARDINALITY_SQL = """
SELECT 'train' AS table_name, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT listing_id) AS BIGINT) AS listings FROM train
UNION ALL
SELECT 'test', CAST(count(DISTINCT user_id) AS BIGINT), CAST(count(DISTINCT listing_id) AS BIGINT) FROM test
"""

DATE_RANGES_SQL = """
SELECT 'train' AS table_name, min(auditing_date) AS min_auditing_date, max(auditing_date) AS max_auditing_date,
       min(due_date) AS min_due_date, max(due_date) AS max_due_date FROM train
UNION ALL
SELECT 'test', min(auditing_date), max(auditing_date), min(due_date), max(due_date) FROM test
"""

AMOUNT_BY_LISTING_DAY_SQL = """
SELECT listing_id, TRY_STRPTIME(repay_date, '%Y-%m-%d')::DATE AS repay_date, sum(due_amt) AS repay_amt
FROM train GROUP BY 1, 2
"""

SHORTFALL_LABELS_SQL = """
SELECT user_id, listing_id,
       CAST(coalesce(date_diff('day', TRY_STRPTIME(repay_date, '%Y-%m-%d')::DATE, due_date), -1) AS INT) AS label,
       CASE WHEN TRY_STRPTIME(repay_date, '%Y-%m-%d')::DATE IS NOT NULL
            THEN due_amt - TRY_CAST(CASE WHEN trim(repay_amt) IN ('', '\\N') THEN NULL ELSE trim(repay_amt) END AS DOUBLE)
            ELSE 0.0 END AS mm
FROM train
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT label, CAST(count(*) AS BIGINT) AS count, count(*) / (SELECT count(*) FROM train) AS r
FROM ({SHORTFALL_LABELS_SQL}) GROUP BY label
"""

SHORTFALL_DISTRIBUTION_SQL = f"""
SELECT mm, CAST(count(*) AS BIGINT) AS count
FROM ({SHORTFALL_LABELS_SQL}) WHERE mm IS NOT NULL GROUP BY mm
"""

USER_OVERLAP_SQL = """
SELECT CAST(count(*) AS BIGINT) AS users_in_both
FROM (SELECT user_id FROM train WHERE user_id IS NOT NULL INTERSECT SELECT user_id FROM test)
"""
