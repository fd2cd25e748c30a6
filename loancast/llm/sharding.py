"""Cutting a corpus into shards of bounded size by extendible hashing.

A shard is a prefix of the documents' key hashes. Starting from no bits, only a
prefix that holds more bytes than the limit is split on its next bit, so shards
stay as large as they may be and a document's shard follows from its key and the
directory alone.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loancast.llm.scratch import saved
from loancast.sources import workspace

HASH_BITS = 63
# Bits by which one pass over the sizes can deepen the directory.
PASS_BITS = 18


def _prefix(hashed: Column, bits: Column | int, of: int = HASH_BITS + 1) -> Column:
    """The first ``bits`` of a hash, or of a prefix that is ``of`` bits long; no bits give 0."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    if of > HASH_BITS:
        return F.call_function("shiftrightunsigned", F.shiftrightunsigned(hashed, 1), (F.lit(HASH_BITS) - bits).cast("int"))
    return F.call_function("shiftrightunsigned", hashed, (F.lit(of) - bits).cast("int"))


def _label(prefix: Column, depth: Column) -> Column:
    """Shard name: its bits after a letter, which keeps them text wherever they are read."""
    return F.concat(F.lit("b"), F.when(depth > 0, F.lpad(F.bin(prefix), depth, "0")).otherwise(""))


def directory(keys: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """The shard of every hash prefix, for rows (hash, bytes), in parts to be looked up one after the other.

    Each part is (bits, table of prefix, shard, pieces): ``prefix`` is a hash's
    first ``bits`` bits and ``shard`` is null where the next part goes deeper.
    Rows that share a whole hash can't be told apart by bits; ``pieces`` tells
    in how many they are dealt.
    """
    parts, start, rows = [], 0, keys
    most = keys.agg(F.sum("bytes")).first()[0] or 0
    while True:
        bits = min(HASH_BITS, start + min(PASS_BITS, max(1, ceil(log2(max(most, 1) / limit)) + 3 if most > limit else 1)))
        cells = saved(rows.groupBy(_prefix(F.col("hash"), bits).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")), "shard-cells")
        levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(bits)))).withColumn("head", _prefix(F.col("prefix"), F.col("depth"), bits))
        fits = levels.groupBy("depth", "head").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") <= limit)
        found = levels.drop("bytes").join(fits, ["depth", "head"]).groupBy("prefix").agg(F.min(F.struct("depth", "head")).alias("leaf"))
        last = bits == HASH_BITS
        pieces = F.least(F.col("rows"), F.ceil(F.col("bytes") * 2 / limit)) if last else F.lit(1)
        shard = F.when(F.col("leaf").isNotNull(), _label(F.col("leaf.head"), F.col("leaf.depth")))
        part = saved(
            cells.join(found, "prefix", "left").select(
                "prefix",
                "bytes",
                (F.coalesce(shard, _label(F.col("prefix"), F.lit(bits))) if last else shard).alias("shard"),
                F.when(F.col("leaf").isNull(), pieces).otherwise(1).cast("bigint").alias("pieces"),
            ),
            "shard-directory",
        )
        parts.append((bits, part.drop("bytes")))
        deeper = part.where("shard is null")
        most = deeper.agg(F.max("bytes")).first()[0]
        if most is None:
            return parts
        rows = rows.withColumn("prefix", _prefix(F.col("hash"), bits)).join(deeper.select("prefix"), "prefix", "left_semi").select("hash", "bytes")
        start = bits


def sharded(docs: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, so that the texts of a shard come to at most ``limit`` bytes.

    A null text has no bytes. A text longer than the limit has a shard to
    itself. Documents of equal key share a shard; only if they exceed the limit
    together are they dealt over several. Null keys count as equal.
    """
    return _sharded(docs, limit, key)[0]


def _sharded(docs: DataFrame, limit: int, key: str) -> tuple[DataFrame, int]:
    """``docs`` with ``shard``, and about how many shards there are."""
    hashed, size = F.xxhash64(key), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    parts = directory(saved(docs.select(hashed.alias("hash"), size.alias("bytes")), "shard-keys"), limit)
    out = docs.drop("shard").select(F.struct("*").alias("doc"), hashed.alias("hash"), F.lit(None).cast("string").alias("shard"), F.lit(1).cast("bigint").alias("pieces"))
    for bits, table in parts:
        table = table.toDF("prefix", "deeper_shard", "deeper_pieces")
        out = out.join(table, _prefix(F.col("hash"), bits) == F.col("prefix"), "left").select(
            "doc", "hash", F.coalesce("shard", "deeper_shard").alias("shard"), F.greatest("pieces", "deeper_pieces").alias("pieces")
        )
    piece = F.when(F.col("pieces") > 1, F.concat(F.lit("-"), F.pmod(F.xxhash64(F.monotonically_increasing_id()), "pieces"))).otherwise("")
    number = sum(table.groupBy("shard").agg(F.max("pieces").alias("pieces")).where("shard IS NOT NULL").agg(F.coalesce(F.sum("pieces"), F.lit(0))).first()[0] for _, table in parts)
    return out.select("doc.*", F.concat("shard", piece).alias("shard")), max(1, number)


def write_shards(docs: DataFrame, limit: int, path: str | None = None, key: str = "doc_id") -> str:
    """Write ``docs`` as one Parquet folder per shard and return where; see ``sharded``."""
    path = path or workspace.run_dir(docs.sparkSession, "shards")
    placed, number = _sharded(docs, limit, key)
    # A task for about every shard, so none holds much more than the limit.
    placed.repartition(number, "shard").write.partitionBy("shard").parquet(path)
    return path
