"""Borrower profile snapshots: latest snapshot, snapshot count and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loancast.operators.encoding import PROFILE_CATEGORIES, apply_codes, fit_codes
from loancast.operators.latest import latest_rows
from loancast.sources.tables import POSITION


def latest_user_info(user_info: DataFrame, with_count: bool = False) -> DataFrame:
    """Each borrower's latest snapshot, whole and uncoded.

    Latest means greatest ``insertdate``, a null date counting as later than any;
    among ties, the row stored later. ``with_count`` adds ``user_info_count``,
    the number of snapshots, from the same aggregate.
    """
    extra = [F.count(F.lit(1)).alias("user_info_count")] if with_count else None
    return latest_rows(user_info, "user_id", "insertdate", POSITION, extra)


def user_info_count(user_info: DataFrame) -> DataFrame:
    """Number of snapshots per borrower, null fields and repeats included."""
    return (
        user_info.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("user_info_count"))
    )


def coded_latest_profile(user_info: DataFrame, categories: list[str] = PROFILE_CATEGORIES) -> DataFrame:
    """Latest snapshot per borrower with categories coded, plus the snapshot count.

    Codes are fitted on all snapshots, before the latest is chosen, and applied
    to the one kept row per borrower. Only numeric extra columns are kept, since
    everything kept becomes a model feature.
    """
    codes = fit_codes(user_info, categories)
    latest = latest_user_info(user_info, with_count=True)
    for c in categories:
        latest = apply_codes(latest, c, codes[c], codes.sizes.get(c))
    keep = ["user_id", *categories]
    for f in latest.schema.fields:
        if f.name in keep or f.name == "user_info_count":
            continue
        if f.name == "insertdate" or isinstance(f.dataType, NumericType):
            keep.append(f.name)
    return latest.select(*keep, "user_info_count")


USER_INFO_COUNT_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS user_info_count
FROM user_info WHERE user_id IS NOT NULL GROUP BY user_id
"""


def _codes_sql(c: str) -> str:
    return (
        f"(SELECT {c} AS v, CAST(row_number() OVER (ORDER BY {c}) - 1 AS INT) AS code "
        f"FROM (SELECT DISTINCT {c} FROM user_info WHERE {c} IS NOT NULL))"
    )


LABEL_ENCODE_SQL = f"""
SELECT u.user_id, c1.code AS reg_mon, c2.code AS gender, u.age, c3.code AS cell_province,
       c4.code AS id_province, c5.code AS id_city, u.insertdate
FROM user_info u
LEFT JOIN {_codes_sql('reg_mon')} c1 ON u.reg_mon = c1.v
LEFT JOIN {_codes_sql('gender')} c2 ON u.gender = c2.v
LEFT JOIN {_codes_sql('cell_province')} c3 ON u.cell_province = c3.v
LEFT JOIN {_codes_sql('id_province')} c4 ON u.id_province = c4.v
LEFT JOIN {_codes_sql('id_city')} c5 ON u.id_city = c5.v
"""

# The latest snapshot's date does not depend on how same-day ties are broken.
LATEST_INSERTDATE_SQL = """
SELECT user_id, CASE WHEN count(*) > count(insertdate) THEN NULL ELSE max(insertdate) END AS insertdate
FROM user_info WHERE user_id IS NOT NULL GROUP BY user_id
"""
