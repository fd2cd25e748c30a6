"""Jobs over a folder of loan tables, each taking ``(spark, data_dir)``.

Each job reads the tables it needs from ``data_dir`` (one ``<name>.parquet``
per table), runs over all of their rows and returns a DataFrame; nothing is
collected. The feature jobs return one row per train and per test loan, told
apart by ``split``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.functions.columns import paid_date
from loancast.operators import arrears, asof, consistency, returns, tag_risk, vintage
from loancast.operators import behavior as beh
from loancast.operators import profiling as profile_reports
from loancast.operators import listings as lst
from loancast.operators import profile as prof
from loancast.operators import repay
from loancast.operators.encoding import PROFILE_CATEGORIES, label_encode as encode_categories
from loancast.plans import features as feat
from loancast.plans.forecasting import staged_labelled
from loancast.sources import ingest, workspace
from loancast.sources.tables import read_raw, read_table

USER_REPAY_COLUMNS = [
    "user_repay_count", "user_repay_nunique", "user_repay_order_id_mean",
    "user_repay_due_amt_mean", "user_repay_due_amt_sum", "user_repay_due_amt_max",
    "user_id_overdue_0", "user_id_overdue_1", "user_id_overdue_rate",
    "user_repay_gap_date_mean", "user_repay_gap_date_sum", "user_repay_gap_date_max",
    "user_repay_gap_date_var",
]
LISTING_REPAY_COLUMNS = [c.replace("user_repay", "listing_id_repay").replace("user_id_overdue", "listing_id_overdue") for c in USER_REPAY_COLUMNS]


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "train")
    test = read_table(spark, data_dir, "test")
    return feat.stacked_loans(feat.labelled_loans(train), test)


# ---------------------------------------------------------------- repayment log


def repay_log_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue flag and days-early gap of every logged instalment."""
    logs = read_table(spark, data_dir, "user_repay_logs")
    return repay.repay_log_flags(logs).drop("due_amt")


def user_repay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 repayment-record features of every borrower in the log."""
    return repay.user_repay_history(read_table(spark, data_dir, "user_repay_logs"))


def listing_repay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 repayment-record features of every loan in the log."""
    return repay.listing_repay_history(read_table(spark, data_dir, "user_repay_logs"))


def _repay_part(data_dir, spark, names, part):
    return repay.repay_history(read_table(spark, data_dir, "user_repay_logs"), names, (part,))


def user_repay_counts(spark, data_dir):
    """Instalments and distinct loans per borrower."""
    return _repay_part(data_dir, spark, repay.BY_USER, "counts")


def user_repay_order(spark, data_dir):
    """Mean instalment number per borrower."""
    return _repay_part(data_dir, spark, repay.BY_USER, "order")


def user_repay_amounts(spark, data_dir):
    """Mean, sum and maximum amount due per borrower."""
    return _repay_part(data_dir, spark, repay.BY_USER, "amounts")


def user_overdue(spark, data_dir):
    """Overdue and paid instalment counts and their odds per borrower."""
    return _repay_part(data_dir, spark, repay.BY_USER, "overdue")


def user_repay_gaps(spark, data_dir):
    """Days-early statistics of paid instalments per borrower."""
    return _repay_part(data_dir, spark, repay.BY_USER, "gaps")


def listing_repay_counts(spark, data_dir):
    """Instalments and distinct borrowers per loan."""
    return _repay_part(data_dir, spark, repay.BY_LISTING, "counts")


def listing_repay_order(spark, data_dir):
    """Mean instalment number per loan."""
    return _repay_part(data_dir, spark, repay.BY_LISTING, "order")


def listing_repay_amounts(spark, data_dir):
    """Mean, sum and maximum amount due per loan."""
    return _repay_part(data_dir, spark, repay.BY_LISTING, "amounts")


def listing_overdue(spark, data_dir):
    """Overdue and paid instalment counts and their odds per loan."""
    return _repay_part(data_dir, spark, repay.BY_LISTING, "overdue")


def listing_repay_gaps(spark, data_dir):
    """Days-early statistics of paid instalments per loan."""
    return _repay_part(data_dir, spark, repay.BY_LISTING, "gaps")


def approx_repay_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct loans per borrower, from mergeable sketches."""
    logs = read_table(spark, data_dir, "user_repay_logs")
    return repay.approx_distinct_per_key(logs, "user_id", "listing_id", "user_repay_nunique_est")


def repay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower and loan repayment history on every train and test loan."""
    logs = read_table(spark, data_dir, "user_repay_logs")
    loans = _loans(spark, data_dir).select("split", "user_id", "listing_id")
    out = feat.with_repay_histories(loans, logs)
    return out.select("split", "user_id", "listing_id", *USER_REPAY_COLUMNS, *LISTING_REPAY_COLUMNS)


def labelled_repay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training loan's label next to its borrower's repayment record."""
    train = feat.labelled_loans(read_table(spark, data_dir, "train"))
    logs = read_table(spark, data_dir, "user_repay_logs")
    out = train.select("user_id", "listing_id", "label").join(repay.user_repay_history(logs), "user_id", "left")
    return out.select("user_id", "listing_id", "label", *USER_REPAY_COLUMNS)


# ---------------------------------------------------------------- listings

USER_LISTING_COLUMNS = (
    ["user_listing_count"]
    + [f"user_term_{s}" for s in ("mean", "min", "max", "sum")]
    + [f"user_rate_{s}" for s in ("mean", "min", "max", "var")]
    + [f"user_principal_{s}" for s in ("mean", "min", "max", "var", "sum")]
    + [f"user_principal_per_term_{s}" for s in ("mean", "min", "max", "var", "sum")]
)


def user_listing_stats(spark, data_dir):
    """Term, rate, principal and principal-per-instalment statistics per borrower."""
    return lst.user_listing_stats(read_table(spark, data_dir, "listing_info"))


def _listing_part(spark, data_dir, part):
    return lst.user_listing_stats(read_table(spark, data_dir, "listing_info"), (part,))


def user_term_stats(spark, data_dir):
    """Listing count and term statistics per borrower."""
    return _listing_part(spark, data_dir, "term")


def user_rate_stats(spark, data_dir):
    """Interest rate statistics per borrower."""
    return _listing_part(spark, data_dir, "rate")


def user_principal_stats(spark, data_dir):
    """Principal statistics per borrower."""
    return _listing_part(spark, data_dir, "principal")


def user_instalment_stats(spark, data_dir):
    """Principal-per-instalment statistics per borrower."""
    return _listing_part(spark, data_dir, "per_term")


def loan_listing_attrs(spark, data_dir):
    """Term, rate and principal of every train and test loan."""
    listings = read_table(spark, data_dir, "listing_info")
    loans = _loans(spark, data_dir).select("split", "user_id", "listing_id")
    return feat.with_listing_attrs(loans, listings).select("split", "user_id", "listing_id", *lst.LISTING_ATTRS)


def listing_features(spark, data_dir):
    """Listing attributes and borrower listing statistics on every loan."""
    listings = read_table(spark, data_dir, "listing_info")
    loans = _loans(spark, data_dir).select("split", "user_id", "listing_id")
    out = feat.with_user_listing_stats(feat.with_listing_attrs(loans, listings), listings)
    return out.select("split", "user_id", "listing_id", *lst.LISTING_ATTRS, *USER_LISTING_COLUMNS)


# ---------------------------------------------------------------- behaviour


def user_behavior_count(spark, data_dir):
    """Actions with a known type per borrower."""
    logs = read_table(spark, data_dir, "user_behavior_logs")
    return beh.behavior_counts(logs, with_pivot=False)


def user_behavior_pivot(spark, data_dir):
    """Actions per borrower and type, one column per type."""
    return beh.behavior_pivot(read_table(spark, data_dir, "user_behavior_logs"))


def behavior_features(spark, data_dir):
    """Behaviour counts in total and per type on every loan."""
    logs = read_table(spark, data_dir, "user_behavior_logs")
    loans = _loans(spark, data_dir).select("split", "user_id", "listing_id")
    out = feat.with_behavior(loans, logs)
    return out.select("split", "user_id", "listing_id", "user_behavior_count", *[c for c in out.columns if c.startswith(beh.TYPE_PREFIX)])


# ---------------------------------------------------------------- profiles


def latest_user_info(spark, data_dir):
    """Each borrower's latest profile snapshot, raw."""
    return prof.latest_user_info(read_table(spark, data_dir, "user_info", positions=True))


def user_info_count(spark, data_dir):
    """Profile snapshots per borrower."""
    return prof.user_info_count(read_table(spark, data_dir, "user_info"))


def label_encode(spark, data_dir):
    """Profile snapshots with the five category columns as integer codes."""
    ui = read_table(spark, data_dir, "user_info")
    return encode_categories(ui, PROFILE_CATEGORIES).select(
        "user_id", "reg_mon", "gender", "age", "cell_province", "id_province", "id_city", "insertdate"
    )


def profile_features(spark, data_dir):
    """Coded latest profile and snapshot count on every loan."""
    ui = read_table(spark, data_dir, "user_info", positions=True)
    loans = _loans(spark, data_dir).select("split", "user_id", "listing_id")
    out = feat.with_profile(loans, ui)
    extra = [c for c in out.columns if c not in ("split", "user_id", "listing_id", *PROFILE_CATEGORIES, "age", "insertdate", "user_info_count")]
    return out.select(
        "split", "user_id", "listing_id", "reg_mon", "gender", "age", "cell_province",
        "id_province", "id_city", "insertdate", "user_info_count", *extra,
    )


def snapshot_age_days(spark, data_dir):
    """Days from the borrower's latest profile snapshot to each loan."""
    ui = read_table(spark, data_dir, "user_info", positions=True)
    latest = prof.latest_user_info(ui).select("user_id", "insertdate")
    loans = _loans(spark, data_dir).select("split", "user_id", "listing_id", "auditing_date")
    out = feat.with_snapshot_age(loans.join(latest, "user_id", "left"))
    return out.select("split", "user_id", "listing_id", F.col("auditing_date_insertdate").cast("int"))


# ---------------------------------------------------------------- loans


def labelled_loans(spark, data_dir):
    """Training loans labelled with days paid early (-10 unpaid), outcomes dropped.

    The labelled train and typed test tables are saved for reuse by later jobs.
    """
    return staged_labelled(spark, data_dir)[0]


def feature_table(spark, data_dir):
    """All train and test loans with every model feature."""
    return feat.feature_table(feat.LoanTables.read(spark, data_dir))


# ---------------------------------------------------------------- profiling


def _train_test(spark, data_dir):
    return {"train": read_table(spark, data_dir, "train"), "test": read_table(spark, data_dir, "test")}


def amount_by_listing_day(spark, data_dir):
    """Amount due per loan and repayment day of the training table."""
    return profile_reports.amount_by_listing_day(read_table(spark, data_dir, "train"))


def table_shape(spark, data_dir):
    """Rows, stored columns and column names of train and test."""
    return profile_reports.table_shape({t: read_raw(spark, data_dir, t) for t in ("train", "test")})


def numeric_summary(spark, data_dir):
    """Exact summary statistics of the numeric columns of train and test."""
    return profile_reports.numeric_summary(_train_test(spark, data_dir), exact=True)


def approx_numeric_summary(spark, data_dir):
    """Summary statistics with sketch-based quartiles, for very large tables."""
    return profile_reports.numeric_summary(_train_test(spark, data_dir), exact=False)


def key_cardinality(spark, data_dir):
    """Exact distinct borrowers and loans of train and test."""
    return profile_reports.key_cardinality(_train_test(spark, data_dir), exact=True)


def approx_key_cardinality(spark, data_dir):
    """Sketch estimates of distinct borrowers and loans of train and test."""
    return profile_reports.key_cardinality(_train_test(spark, data_dir), exact=False)


def date_ranges(spark, data_dir):
    """Earliest and latest loan and due dates of train and test."""
    return profile_reports.date_ranges(_train_test(spark, data_dir))


def label_distribution(spark, data_dir):
    """Training loans per profiling label (-1 unpaid), as counts and shares."""
    return profile_reports.label_distribution(read_table(spark, data_dir, "train"))


def shortfall_labels(spark, data_dir):
    """Profiling label and paid-amount shortfall of every training loan."""
    return profile_reports.shortfall_labels(read_table(spark, data_dir, "train"))


def shortfall_distribution(spark, data_dir):
    """Training loans per exact shortfall."""
    return profile_reports.shortfall_distribution(read_table(spark, data_dir, "train"))


def preview_rows(spark, data_dir):
    """The five rows with the smallest loan id of train and of test."""
    return profile_reports.preview_rows(_train_test(spark, data_dir))


def user_overlap(spark, data_dir):
    """Borrowers present in both train and test."""
    t = _train_test(spark, data_dir)
    return profile_reports.user_overlap(t["train"], t["test"])


def data_profile(spark, data_dir):
    """All profiling reports of train and test as one long table."""
    t = _train_test(spark, data_dir)
    return profile_reports.data_profile(t["train"], t["test"])


def paid_loans(spark, data_dir):
    """Training loans whose first instalment was paid, outcome columns kept as text."""
    train = read_table(spark, data_dir, "train")
    return train.where(paid_date("repay_date").isNotNull())


# ---------------------------------------------------------------- ingest


def loan_tables_ingest(spark, data_dir, output_dir: str | None = None):
    """Type the seven loan tables, write them and their quarantined rows; report counts."""
    out = output_dir or workspace.run_dir(spark, "ingest")
    return ingest.ingest(spark, data_dir, out)


# ---------------------------------------------------------------- as of a day, by month


def repay_history_asof(spark, data_dir):
    """Each loan with its borrower's repayment record as it stood when the loan was made."""
    loans = [read_table(spark, data_dir, t).select(F.lit(t).alias("split"), "user_id", "listing_id", "auditing_date") for t in ("train", "test")]
    return asof.repay_history_asof(loans[0].unionByName(loans[1]), read_table(spark, data_dir, "user_repay_logs"))


def vintage_overdue(spark, data_dir):
    """Unpaid instalments and amounts by the month in which the loans were made."""
    return vintage.vintage_overdue(read_table(spark, data_dir, "listing_info"), read_table(spark, data_dir, "user_repay_logs"))


def missed_payment_transitions(spark, data_dir):
    """How many loans move from one number of missed instalments to another, by month."""
    return arrears.missed_payment_transitions(read_table(spark, data_dir, "user_repay_logs"))


def loan_returns(spark, data_dir):
    """Stated and realised yearly rate by month made and term, over loans that have fully fallen due."""
    return returns.loan_returns(read_table(spark, data_dir, "listing_info"), read_table(spark, data_dir, "user_repay_logs"))


def tag_default_risk(spark, data_dir):
    """How often loans stay unpaid at first, by the tags that their borrowers had before."""
    tagged = tag_risk.tags_when_made(read_table(spark, data_dir, "train"), read_table(spark, data_dir, "user_taglist", positions=True))
    return tag_risk.tag_default_risk(workspace.saved(tagged, "tags-when-made"))


def cross_table_checks(spark, data_dir, failed_dir: str | None = None):
    """Rows checked and failed by each check between the tables.

    The failing rows are written to ``failed_dir`` with the name of the check, by default a new work folder.
    """
    tables = [read_table(spark, data_dir, t) for t in ("train", "test", "listing_info", "user_repay_logs")]
    checked = consistency.checked_rows(*tables)
    checked.where("failed").select("check_name", "row", "n").write.parquet(failed_dir or workspace.run_dir(spark, "failed-checks"))
    return consistency.check_counts(checked)
