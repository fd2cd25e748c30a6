"""Latest row per key, as a mergeable aggregate.

"Sort by date and keep each key's last row" becomes ``max`` over a struct whose
leading fields are the ordering: Spark aggregates it map-side like any other
``max``, so no key's rows are ever gathered into one task, however many a
borrower has. The whole row rides along in the struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loancast.sources.tables import POSITION


def latest_rows(
    df: DataFrame,
    key: str,
    order: str,
    tiebreak: str | None = POSITION,
    extra_aggs: list[Column] | None = None,
    keep_tiebreak: bool = False,
) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` value.

    A null ``order`` counts as later than any value. Rows tied on ``order`` go
    to the greatest ``tiebreak`` (the stored position: the later row wins);
    without one, ties are broken on the remaining columns so the result is
    still deterministic. ``extra_aggs`` are computed over all of the key's
    rows in the same pass (for example a snapshot count).
    """
    has_tb = tiebreak is not None and tiebreak in df.columns
    payload = [c for c in df.columns if c != key and not (has_tb and c == tiebreak)]
    sort_key = [F.col(order).isNull().alias("_latest_null"), F.col(order).alias("_latest_order")]
    if has_tb:
        sort_key.append(F.col(tiebreak).alias("_latest_tb"))
    best = F.max(
        F.struct(F.struct(*sort_key).alias("k"), F.struct(*[F.col(c) for c in payload]).alias("v"))
    ).alias("_latest")
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(best, *(extra_aggs or []))
    extra = [c for c in agg.columns if c not in (key, "_latest")]
    cols = [F.col(key)] + [F.col(f"_latest.v.{c}").alias(c) for c in payload]
    if has_tb and keep_tiebreak:
        cols.append(F.col("_latest.k._latest_tb").alias(tiebreak))
    return agg.select(*cols, *[F.col(c) for c in extra])
