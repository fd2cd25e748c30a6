"""How feature values differ between the loans a model learned from and those it forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.functions.columns import nan_to_null
from loancast.operators.ranking import with_running_totals

SPLITS = ["train", "test"]


def feature_drift(loans: DataFrame, names: list[str]) -> DataFrame:
    """One row per feature: its non-null values and share of nulls per split, and their distance ``ks``.

    ``ks`` is the largest difference, over all thresholds, between the splits'
    shares of values at or below the threshold (the Kolmogorov-Smirnov
    statistic); null when a split has no value. NaN counts as null. Equal values
    are counted before they are sorted, so a common value costs one row.
    """
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), nan_to_null(F.col(f"`{n}`").cast("double")).alias("x")) for n in names])
    counted = loans.select("split", F.inline(cells)).groupBy("feature", "x").agg(*[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
    # A feature's nulls come first, then its values in ascending order.
    ranked = with_running_totals(counted, SPLITS, F.col("feature"), F.col("x").asc_nulls_first())
    missing = F.col("x").isNull()
    per_feature = {}
    for s in SPLITS:
        per_feature[f"n_{s}"] = F.coalesce(F.sum(F.when(~missing, F.col(s))), F.lit(0))
        per_feature[f"rows_{s}"] = F.sum(s)
        per_feature[f"start_{s}"] = F.min(F.col(f"{s}_upto") - F.when(missing, 0).otherwise(F.col(s)))
    totals = ranked.groupBy("feature").agg(*[c.alias(n) for n, c in per_feature.items()])
    below = {s: F.try_divide(F.col(f"{s}_upto") - F.col(f"start_{s}"), F.col(f"n_{s}")) for s in SPLITS}
    distance = ranked.join(F.broadcast(totals), "feature").groupBy("feature", *[f"{k}_{s}" for s in SPLITS for k in ("n", "rows")]).agg(
        F.max(F.when(~missing, F.abs(below["train"] - below["test"]))).alias("ks")
    )
    null_share = [F.try_divide(F.col(f"rows_{s}") - F.col(f"n_{s}"), F.col(f"rows_{s}")).alias(f"null_share_{s}") for s in SPLITS]
    return distance.select("feature", "n_train", "n_test", *null_share, "ks")
