"""Removing lines that many documents share, reversibly.

``LineStore`` keeps an exact table of line references (which document holds
which line) as a log of insertions and deletions, so documents can be added and
taken back. Lines belong to shards, whose number grows with the corpus. A change
counts only the shards of its own lines anew, and updates their cuckoo filters,
which hold the lines to drop in a few bytes each. Documents are screened against
the filters first; the exact table confirms what they let through, so a filter's
false alarms never drop a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loancast.llm.scratch import with_small_batches
from loancast.sources import workspace

SLOTS = 4
LOAD = 0.9
MAX_KICKS = 500
# Line references of a shard, about, and the filters that a task keeps at hand.
SHARD_LINES = 1 << 18
FILTERS = 16
KEY = ["high", "low"]
LINE = "high bigint, low bigint"


class CuckooFilter:
    """A set of 128-bit keys kept as 16-bit tags, with deletion and rare false alarms."""

    def __init__(self, capacity: int = 0, tags: bytes | None = None):
        if tags is None:
            buckets = 1 << max(1, int(np.ceil(np.log2(max(1, capacity) / SLOTS / LOAD))))
            self.tags = np.zeros((buckets, SLOTS), np.uint16)
        else:
            self.tags = np.frombuffer(tags, np.uint16).reshape(-1, SLOTS).copy()

    def _places(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tag = (np.asarray(high).astype(np.uint64) & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)
        first = np.asarray(low).astype(np.uint64) & np.uint64(len(self.tags) - 1)
        return tag, first, self._other(first, tag)

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return (bucket ^ (tag.astype(np.uint64) * np.uint64(0x5BD1E995))) & np.uint64(len(self.tags) - 1)

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        tag, first, second = self._places(high, low)
        return ((self.tags[first] == tag[:, None]) | (self.tags[second] == tag[:, None])).any(1)

    def insert(self, high: np.ndarray, low: np.ndarray) -> bool:
        """Add keys; False when the filter is too full and must be rebuilt larger."""
        for tag, *buckets in zip(*self._places(high, low)):
            for bucket in buckets:
                if len(free := np.flatnonzero(self.tags[bucket] == 0)):
                    self.tags[bucket, free[0]] = tag
                    break
            else:
                for kick in range(MAX_KICKS):
                    slot = kick % SLOTS
                    tag, self.tags[bucket, slot] = self.tags[bucket, slot], tag
                    bucket = self._other(bucket, tag)
                    if len(free := np.flatnonzero(self.tags[bucket] == 0)):
                        self.tags[bucket, free[0]] = tag
                        break
                else:
                    return False
        return True

    def delete(self, high: np.ndarray, low: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for tag, *buckets in zip(*self._places(high, low)):
            for bucket in buckets:
                if len(held := np.flatnonzero(self.tags[bucket] == tag)):
                    self.tags[bucket, held[0]] = 0
                    break


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """128-bit key of each line, None for lines below ``min_chars``.

    A line's key ignores ASCII white space at both ends and the case of A-Z.
    """
    keys = []
    for line in (text or "").encode("utf-8").split(b"\n"):
        line = line.strip().lower()
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode("utf-8")) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def _references(batches: Iterator[pd.DataFrame], min_chars: int) -> Iterator[pd.DataFrame]:
    for docs in batches:
        held = [set(line_keys(text, min_chars)) - {None} for text in docs["text"]]
        keys = np.frombuffer(b"".join(k for keys in held for k in keys), ">i8").reshape(-1, 2).astype(np.int64)
        yield pd.DataFrame({"high": keys[:, 0], "low": keys[:, 1], "doc_id": np.repeat(docs["doc_id"].to_numpy(), [len(k) for k in held])})


@lru_cache(maxsize=FILTERS)
def _filter(folder: str, shard: int) -> CuckooFilter:
    store, path = fs.FileSystem.from_uri(folder)
    (tags,) = parquet.read_table(f"{path}/shard={shard}", filesystem=store, columns=["tags"], partitioning=None).column("tags").to_pylist()
    return CuckooFilter(tags=tags)


def _screened(batches: Iterator[pd.DataFrame], folders: dict[int, str]) -> Iterator[pd.DataFrame]:
    """The rows that their shard's filter lets through; rows arrive by shard, so a task reads few filters."""
    for rows in batches:
        high, low, shard = rows["high"].to_numpy(), rows["low"].to_numpy(), rows["shard"].to_numpy()
        keep = np.zeros(len(rows), bool)
        for s in np.unique(shard).tolist():
            own = np.flatnonzero(shard == s)
            keep[own] = _filter(folders[s], s).contains(high[own], low[own])
        yield rows[keep]


def _changed_filter(shard: tuple, old: pd.DataFrame, now: pd.DataFrame, change: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after ``change``; built anew from ``now`` when it is missing or full."""
    tags = None if old.empty else CuckooFilter(tags=old["tags"].iloc[0])
    if tags is not None:
        gone, new = change[~change["frequent"]], change[change["frequent"]]
        tags.delete(gone["high"].to_numpy(), gone["low"].to_numpy())
        if not tags.insert(new["high"].to_numpy(), new["low"].to_numpy()):
            tags = None
    size = max(len(now), 1)
    while tags is None:
        tags = CuckooFilter(size)
        if not tags.insert(now["high"].to_numpy(), now["low"].to_numpy()):
            tags, size = None, 2 * size
    return pd.DataFrame({"shard": [shard[0]], "tags": [tags.tags.tobytes()]})


def _kept_lines(texts: pd.Series, drops: pd.Series, min_chars: int) -> pd.DataFrame:
    out = []
    for text, drop in zip(texts, drops):
        if drop is None:
            out.append((text, (text or "").count("\n") + 1, 0))
            continue
        gone = set(map(bytes, drop))
        lines = text.split("\n")
        kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in gone]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


class LineStore:
    """Line references of a growing or shrinking corpus, under a folder of its own.

    A line of at least ``min_chars`` code points that at least ``min_docs``
    documents hold stays only in the one with the largest doc_id. Every change
    writes new files and leaves the old ones as they are.
    """

    def __init__(self, spark: SparkSession, path: str, min_chars: int = 40, min_docs: int = 5, shard_lines: int = SHARD_LINES):
        self.spark, self.path = spark, path
        self.min_chars, self.min_docs, self.shard_lines = min_chars, min_docs, shard_lines
        self.changes = self.lines = self.shards = 0
        # The changes that the reference log consists of, and each shard's last one.
        self.log: list[int] = []
        self.current: dict[int, int] = {}

    def add(self, docs: DataFrame) -> None:
        """Count the lines of ``docs``; rows without a doc_id are not counted, repeated rows count once."""
        found = with_small_batches(docs).where("doc_id is not null").select("doc_id", "text").mapInPandas(partial(_references, min_chars=self.min_chars), f"{LINE}, doc_id bigint")
        self._change(found.withColumn("change", F.lit(1)))

    def remove(self, doc_ids: DataFrame) -> None:
        """Take back every line of the documents in ``doc_ids``."""
        if self.log:
            held = self._held(self._references()).join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
            self._change(held.select(*KEY, "doc_id", F.lit(-1).alias("change")))

    def _shard(self) -> Column:
        return F.pmod(F.shiftright("high", 16), F.lit(self.shards)).cast("bigint").alias("shard")

    def _references(self, shards: list[int] | None = None) -> DataFrame:
        log = self.spark.read.schema(f"shard bigint, {LINE}, doc_id bigint, change int, at int").parquet(*[f"{self.path}/references/{k}" for k in self.log])
        return log if shards is None else log.where(F.col("shard").isin(shards))

    def _held(self, log: DataFrame) -> DataFrame:
        """(shard, high, low, doc_id) of each line reference still counted."""
        if len(self.log) == 1:
            return log.select("shard", *KEY, "doc_id").distinct()
        last = F.max(F.struct("at", "change"))["change"]
        return log.groupBy("shard", *KEY, "doc_id").agg(last.alias("change")).where("change > 0").drop("change")

    def _change(self, rows: DataFrame) -> None:
        """Log the changed references, then count and filter the lines of their shards anew."""
        at = self.changes
        rows = workspace.saved(rows, "changed-lines")
        self.lines += rows.where("change > 0").count()
        shards = 1 << max(0, ceil(log2(max(1, self.lines) / self.shard_lines)))
        grown = shards > self.shards
        if grown:
            # With more shards every line has a new one, so the log starts anew.
            if self.log:
                rows = rows.unionByName(self._held(self._references()).select(*KEY, "doc_id", F.lit(1).alias("change")))
            self.shards, self.log, self.current = shards, [], {}
        # Sorted by shard, so that few files hold any one; a line that very many documents hold spreads over several.
        order = ["shard", *KEY, "doc_id"]
        placed = rows.select(self._shard(), *KEY, "doc_id", "change", F.lit(at).alias("at"))
        placed.repartitionByRange(*order).sortWithinPartitions("shard").write.parquet(f"{self.path}/references/{at}")
        self.changes += 1
        self.log.append(at)
        touched = list(range(shards)) if grown else sorted(r["shard"] for r in placed.select("shard").distinct().collect())
        counts = self._held(self._references(None if grown else touched)).groupBy("shard", *KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        counts.where(F.col("n_docs") >= self.min_docs).write.parquet(f"{self.path}/frequent/{at}")
        before = {shard: self.current[shard] for shard in touched if shard in self.current}
        self._refresh_filters(at, touched, before)
        self.current.update(dict.fromkeys(touched, at))

    def _of(self, current: dict[int, int], kind: str, schema: str) -> DataFrame:
        """Rows of the given shards, each from the change that last touched it."""
        table = self.spark.createDataFrame([], schema)
        for at in sorted(set(current.values())):
            shards = [shard for shard, last in current.items() if last == at]
            table = table.union(self.spark.read.schema(schema).parquet(f"{self.path}/{kind}/{at}").where(F.col("shard").isin(shards)).select(table.columns))
        return table

    def frequent(self, current: dict[int, int] | None = None) -> DataFrame:
        """(shard, high, low, n_docs, last_doc) of the lines that are now in enough documents."""
        return self._of(self.current if current is None else current, "frequent", f"shard bigint, {LINE}, n_docs bigint, last_doc bigint")

    def _refresh_filters(self, at: int, touched: list[int], earlier: dict[int, int]) -> None:
        now = self.frequent(dict.fromkeys(touched, at)).select("shard", *KEY)
        before = self.frequent(earlier).select("shard", *KEY)
        change = now.join(before, ["shard", *KEY], "left_anti").withColumn("frequent", F.lit(True))
        change = change.union(before.join(now, ["shard", *KEY], "left_anti").withColumn("frequent", F.lit(False)))
        old = self._of(earlier, "filters", "tags binary, shard bigint")
        # Every touched shard has a filter, if an empty one.
        nothing = {"high": F.lit(0).cast("bigint"), "low": F.lit(0).cast("bigint"), "frequent": F.lit(True)}
        no_tags = F.lit(None).cast("binary")
        rows = (
            now.withColumns({"kind": F.lit("now"), "frequent": F.lit(True), "tags": no_tags})
            .unionByName(change.withColumns({"kind": F.lit("change"), "tags": no_tags}))
            .unionByName(old.withColumns({"kind": F.lit("old"), **nothing}))
            .unionByName(self.spark.createDataFrame([(shard,) for shard in touched], "shard bigint").withColumns({"kind": F.lit("touched"), "tags": no_tags, **nothing}))
        )

        def refreshed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            of = dict(tuple(rows.groupby("kind")))
            none = rows.iloc[:0]
            return _changed_filter(key, *[of.get(k, none) for k in ("old", "now", "change")])

        rows.groupBy("shard").applyInPandas(refreshed, "shard bigint, tags binary").write.partitionBy("shard").parquet(f"{self.path}/filters/{at}")

    def drops(self) -> DataFrame:
        """(doc_id, lines): the keys of the lines that each counted document loses."""
        if not self.log:
            return self.spark.createDataFrame([], "doc_id bigint, lines array<binary>")
        folders = {shard: f"{self.path}/filters/{at}" for shard, at in self.current.items()}
        log = self._references()
        held = self._held(log.mapInPandas(partial(_screened, folders=folders), log.schema))
        line = F.unhex(F.concat(F.lpad(F.hex("high"), 16, "0"), F.lpad(F.hex("low"), 16, "0")))
        return held.join(self.frequent(), ["shard", *KEY]).where("doc_id <> last_doc").groupBy("doc_id").agg(F.collect_set(line).alias("lines"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without their dropped lines, plus n_lines (before) and n_dropped.

        A document that loses nothing keeps its text as it is, null included; a
        null or empty text is one empty line; one that loses every line is left
        with an empty text. Documents never added lose nothing.
        """
        @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
        def kept(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
            return _kept_lines(texts, drops, min_chars)

        min_chars = self.min_chars
        whole = with_small_batches(docs).select(F.col("doc_id").alias("id"), F.struct("*").alias("doc"))
        found = whole.join(self.drops().toDF("id", "lines"), "id", "left").select("doc", F.inline(F.array(kept("doc.text", "lines"))))
        columns = [F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
        return found.select(*columns, "n_lines", "n_dropped")


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without lines that many of them share, by a store built for this one corpus."""
    spark = docs.sparkSession
    store = LineStore(spark, workspace.run_dir(spark, "lines"), min_chars, min_docs)
    store.add(docs)
    return store.clean(docs)
