"""Reusable intermediate tables, rebuilt when their inputs change.

A staged table is written once as Parquet under the shared work folder and read
back, which also cuts the plan's lineage: later steps (several model fits over
one feature table, say) start from files instead of recomputing six joins, and
a lost executor costs one re-read rather than the whole upstream plan.

A stage is valid only if its write committed (Spark's ``_SUCCESS`` marker) and
its name carries a fingerprint of the input files (path, size, modification
time), of the options that shaped it and of the library code. Changed inputs
or code therefore get a new stage instead of silently reusing an old one.
"""

from __future__ import annotations

import functools
import hashlib
import json
import pathlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.sources import workspace


def file_entries(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and modification time of every file under ``path``, listed by Spark; no file is read."""
    if not workspace.exists(spark, path):
        return spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")


def files_digest(spark: SparkSession, path: str) -> list[int]:
    """Number of files under ``path``, and two sums over hashes of their names, lengths and times.

    The driver sees these three numbers, however many files there are.
    """
    digest = lambda seed: F.coalesce(F.sum(F.xxhash64(F.lit(seed), "path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")), F.lit(0)).cast("string")
    return list(file_entries(spark, path).agg(F.count("*"), digest(1), digest(2)).first())


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of this library's source: a stage written by other code is never reused."""
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha256()
    for f in sorted(root.rglob("*.py")):
        h.update(str(f.relative_to(root)).encode("utf-8"))
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


def fingerprint(spark: SparkSession, inputs: list[str], options: dict | None = None) -> str:
    """Key of a stage: its input files, its options and the code that builds it."""
    entries = [files_digest(spark, p) for p in inputs]
    blob = json.dumps([entries, options or {}, code_digest()], sort_keys=True, default=str)
    return hashlib.sha256(blob.encode("utf-8")).hexdigest()[:16]


def cache_root(spark: SparkSession) -> str:
    return f"{workspace.checkpoint_root(spark)}/loancast/cache"


def staged(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read stage ``name`` for fingerprint ``key``, building and writing it first if needed.

    Each build writes its own attempt folder, complete once Spark's
    ``_SUCCESS`` marker is there, so concurrent or interrupted builds never
    share files and a half-written stage is never read.
    """
    path = f"{cache_root(spark)}/{name}-{key}"
    found = workspace.complete_attempt(spark, path, "_SUCCESS")
    if found is None:
        build().write.parquet(workspace.new_attempt(path))
        found = workspace.complete_attempt(spark, path, "_SUCCESS")
    return spark.read.parquet(found)
