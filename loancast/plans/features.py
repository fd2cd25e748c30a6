"""The loan feature table: every train and test loan with all its features.

Train and test loans are stacked into one table with a ``split`` column, so
every side table is aggregated once and joined once for both. The side tables
are aggregated to one row per key before they are joined (left outer joins, so
a loan is never dropped, and nothing is filled afterwards). Joins on the same
key are adjacent: the loans are shuffled once by ``listing_id`` for the two
loan-keyed joins and once by ``user_id`` for the four borrower-keyed ones, and
the adaptive planner broadcasts any side that turns out small at run time.

Nothing restricts the side tables to dates before the loan, exactly as the
features were first defined; the repayment log even holds the training loans'
own first instalments. Validation error on these features therefore overstates
forecast accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.functions.columns import paid_date, repay_label
from loancast.operators.behavior import USER_BEHAVIOR_FEATURES_SQL, behavior_counts
from loancast.operators.listings import USER_LISTING_STATS_SQL, listing_attrs, user_listing_stats
from loancast.operators.profile import LATEST_INSERTDATE_SQL, coded_latest_profile
from loancast.operators.repay import LISTING_REPAY_HISTORY_SQL, USER_REPAY_HISTORY_SQL
from loancast.operators.repay_pairs import repay_histories
from loancast.sources.tables import read_table

LOAN_COLUMNS = ["user_id", "listing_id", "auditing_date", "due_date", "due_amt"]

# Columns of the feature table that are keys, dates or the label, never features.
NON_FEATURES = {"split", "user_id", "listing_id", "auditing_date", "due_date", "insertdate", "label"}


@dataclass
class LoanTables:
    """The six input tables of the forecast, typed."""

    train: DataFrame
    test: DataFrame
    listing_info: DataFrame
    user_info: DataFrame
    user_behavior_logs: DataFrame
    user_repay_logs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> "LoanTables":
        return cls(
            train=read_table(spark, data_dir, "train", fmt=fmt),
            test=read_table(spark, data_dir, "test", fmt=fmt),
            listing_info=read_table(spark, data_dir, "listing_info", fmt=fmt),
            user_info=read_table(spark, data_dir, "user_info", positions=True, fmt=fmt),
            user_behavior_logs=read_table(spark, data_dir, "user_behavior_logs", fmt=fmt),
            user_repay_logs=read_table(spark, data_dir, "user_repay_logs", fmt=fmt),
        )


def labelled_loans(train: DataFrame) -> DataFrame:
    """Training loans with ``label`` = days paid before the due date, -10 if unpaid.

    A valid ``yyyy-MM-dd`` repayment date means paid that day; ``\\N``, blank,
    null or bad text mean unpaid. Paying late gives a negative label (ten days
    late is -10, like unpaid). The outcome columns are dropped.
    """
    return train.select(
        *LOAN_COLUMNS,
        repay_label("due_date", paid_date("repay_date")).alias("label"),
    )


def stacked_loans(labelled: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test loans in one table, told apart by ``split``; test has no label."""
    return labelled.select(F.lit("train").alias("split"), *LOAN_COLUMNS, "label").unionByName(
        test.select(F.lit("test").alias("split"), *LOAN_COLUMNS, F.lit(None).cast("int").alias("label"))
    )


def with_listing_attrs(loans: DataFrame, listing_info: DataFrame) -> DataFrame:
    """Add term, rate and principal by ``listing_id`` (a repeated listing repeats the loan)."""
    return loans.join(listing_attrs(listing_info), "listing_id", "left")


def with_user_listing_stats(loans: DataFrame, listing_info: DataFrame) -> DataFrame:
    return loans.join(user_listing_stats(listing_info), "user_id", "left")


def with_profile(loans: DataFrame, user_info: DataFrame) -> DataFrame:
    return loans.join(coded_latest_profile(user_info), "user_id", "left")


def with_behavior(loans: DataFrame, logs: DataFrame, types: list | None = None) -> DataFrame:
    return loans.join(behavior_counts(logs, types), "user_id", "left")


def with_repay_histories(loans: DataFrame, logs: DataFrame) -> DataFrame:
    by_user, by_listing = repay_histories(logs)
    return loans.join(by_listing, "listing_id", "left").join(by_user, "user_id", "left")


def with_snapshot_age(loans: DataFrame) -> DataFrame:
    """``auditing_date_insertdate``: days from the latest profile snapshot to the loan."""
    return loans.withColumn("auditing_date_insertdate", F.datediff("auditing_date", "insertdate"))


def slash_names(df: DataFrame) -> DataFrame:
    """Name the principal-per-instalment features ``user_principal/term_*`` as the model knows them."""
    return df.select(
        *[
            F.col(c).alias(c.replace("user_principal_per_term_", "user_principal/term_"))
            for c in df.columns
        ]
    )


@dataclass
class SideTables:
    """The side tables aggregated to one row per key, ready to join to any loans."""

    listing_attrs: DataFrame
    user_listing_stats: DataFrame
    profile: DataFrame
    behavior: DataFrame
    user_repay: DataFrame
    listing_repay: DataFrame

    @classmethod
    def build(cls, tables: LoanTables, behavior_codes: list | None = None) -> "SideTables":
        user_repay, listing_repay = repay_histories(tables.user_repay_logs)
        return cls(
            listing_attrs=listing_attrs(tables.listing_info),
            user_listing_stats=user_listing_stats(tables.listing_info),
            profile=coded_latest_profile(tables.user_info),
            behavior=behavior_counts(tables.user_behavior_logs, behavior_codes),
            user_repay=user_repay,
            listing_repay=listing_repay,
        )

    def attach(self, loans: DataFrame) -> DataFrame:
        """Left-join every side table to ``loans``, loan-keyed joins first."""
        by_listing = loans.join(self.listing_attrs, "listing_id", "left").join(self.listing_repay, "listing_id", "left")
        by_user = (
            by_listing.join(self.user_listing_stats, "user_id", "left")
            .join(self.profile, "user_id", "left")
            .join(self.behavior, "user_id", "left")
            .join(self.user_repay, "user_id", "left")
        )
        return slash_names(with_snapshot_age(by_user))


def feature_table(tables: LoanTables, behavior_codes: list | None = None) -> DataFrame:
    """All train and test loans with the full feature set.

    Columns: split, the loan columns, label (null for test), then listing
    attributes and borrower listing statistics, the coded latest profile and
    snapshot count, behaviour counts, borrower and loan repayment history, and
    the snapshot age.
    """
    loans = stacked_loans(labelled_loans(tables.train), tables.test)
    return SideTables.build(tables, behavior_codes).attach(loans)


def feature_names(features: DataFrame) -> list[str]:
    """Model feature columns in ascending code point order, so no run differs."""
    return sorted((c for c in features.columns if c not in NON_FEATURES), key=lambda s: s.encode("utf-8"))


# DuckDB statements of the loan-level jobs, over views named like the tables.
LABELLED_LOANS_SQL = """
SELECT user_id, listing_id, auditing_date, due_date, due_amt,
       CAST(coalesce(date_diff('day', TRY_STRPTIME(repay_date, '%Y-%m-%d')::DATE, due_date), -10) AS INT) AS label
FROM train
"""

PAID_LOANS_SQL = """
SELECT user_id, listing_id, auditing_date, due_date, due_amt, repay_date, repay_amt
FROM train WHERE TRY_STRPTIME(repay_date, '%Y-%m-%d') IS NOT NULL
"""

STACKED_LOANS_SQL = """
SELECT 'train' AS split, user_id, listing_id, auditing_date FROM train
UNION ALL
SELECT 'test', user_id, listing_id, auditing_date FROM test
"""

LOAN_LISTING_ATTRS_SQL = f"""
SELECT l.split, l.user_id, l.listing_id, i.term, i.rate, i.principal
FROM ({STACKED_LOANS_SQL}) l LEFT JOIN listing_info i ON l.listing_id = i.listing_id
"""


def _with_user_sql(loans_sql: str, side_sql: str, key: str = "user_id") -> str:
    return f"SELECT l.*, s.* EXCLUDE ({key}) FROM ({loans_sql}) l LEFT JOIN ({side_sql}) s ON l.{key} = s.{key}"


def listing_features_sql() -> str:
    return _with_user_sql(LOAN_LISTING_ATTRS_SQL, USER_LISTING_STATS_SQL)


def behavior_features_sql() -> str:
    loans = "SELECT split, user_id, listing_id FROM (" + STACKED_LOANS_SQL + ")"
    return _with_user_sql(loans, USER_BEHAVIOR_FEATURES_SQL)


def repay_features_sql() -> str:
    loans = "SELECT split, user_id, listing_id FROM (" + STACKED_LOANS_SQL + ")"
    return _with_user_sql(_with_user_sql(loans, USER_REPAY_HISTORY_SQL), LISTING_REPAY_HISTORY_SQL, "listing_id")


def labelled_repay_history_sql() -> str:
    loans = f"SELECT user_id, listing_id, label FROM ({LABELLED_LOANS_SQL})"
    return _with_user_sql(loans, USER_REPAY_HISTORY_SQL)


def snapshot_age_days_sql() -> str:
    return f"""
SELECT l.split, l.user_id, l.listing_id, CAST(date_diff('day', p.insertdate, l.auditing_date) AS INT) AS auditing_date_insertdate
FROM ({STACKED_LOANS_SQL}) l LEFT JOIN ({LATEST_INSERTDATE_SQL}) p ON l.user_id = p.user_id
"""
