"""Near-duplicate documents by SimHash, searched with covering locality-sensitive hashing.

A document's fingerprint holds, per bit, the majority of its word shingles'
hashes. Fingerprints within ``radius`` differing bits are linked. The search
keeps, for every table, only the bits of a structured mask: the masks are made
so that whatever ``radius`` bits differ, some mask leaves them all out, hence
every such pair meets in a bucket of some table and none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.llm.components import connected_components, spanning_links
from loancast.llm.scratch import saved, with_small_batches

BITS = 64
SEED = 42
# Shingles hashed at a time, so that a very long text needs no more memory.
CHUNK = 1 << 16
# Buckets up to this size are compared at once with the whole batch's; larger
# ones are split by further masks, or compared in blocks of this many cells.
SMALL_RUN = 32
LARGE_RUN = 4096
BLOCK_CELLS = 1 << 22


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks over ``positions`` of which, for any ``radius`` positions, one avoids them all.

    Position i gets a nonzero vector of radius + 1 bits; a mask for each nonzero
    vector v holds the positions whose vector has an odd overlap with v. Any
    ``radius`` vectors leave some v with even overlap with every one of them.
    """
    size = 1 << (radius + 1)
    vectors = [(p, 1 + i % (size - 1)) for i, p in enumerate(positions)]
    return [sum(1 << p for p, u in vectors if (u & v).bit_count() % 2) for v in range(1, size)]


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's lower-cased word shingles, as a signed 64-bit number; 0 without words."""
    tokens = text.encode("utf-8").lower().split() if text else []
    if not tokens:
        return 0
    n = min(words, len(tokens))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(islice(tokens, i, None) for i in range(n)))), repeat(SEED))
    total, counts = 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter(islice(hashes, CHUNK), dtype=">u8")):
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int32)
        total += len(part)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links(run: np.ndarray, prints: np.ndarray, ids: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between ids whose fingerprints share a run (rows sorted by run) and lie within the radius."""
    start = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    size = np.diff(np.r_[start, len(run)])
    each = np.repeat(size, size)
    small = np.flatnonzero((each > 1) & (each <= SMALL_RUN))
    r, p, i = run[small], prints[small], ids[small]
    for step in range(1, int(each[small].max(initial=1))):
        near = np.flatnonzero((r[step:] == r[:-step]) & (np.bitwise_count(p[step:] ^ p[:-step]) <= radius))
        if len(near):
            yield i[near], i[near + step]
    for s, n in zip(start[size > SMALL_RUN], size[size > SMALL_RUN]):
        p, i = prints[s : s + n], ids[s : s + n]
        varying = int(np.bitwise_or.reduce(p ^ p[0]))
        positions = [b for b in range(BITS) if varying >> b & 1]
        if n > LARGE_RUN and len(positions) >= 1 << (radius + 1):
            for mask in covering_masks(positions, radius):
                key = p & np.uint64(mask)
                order = np.argsort(key, kind="stable")
                yield from _links(key[order], p[order], i[order], radius)
            continue
        rows = max(1, BLOCK_CELLS // n)
        for top in range(0, n, rows):
            x, y = np.nonzero(np.bitwise_count(p[top : top + rows, None] ^ p[None, top:]) <= radius)
            if (later := y > x).any():
                yield i[top + x[later]], i[top + y[later]]


def _link_buckets(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within buckets; rows arrive sorted by table and key, so a bucket may span batches."""

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        table, key = rows["table"].to_numpy(), rows["key"].to_numpy()
        new = np.r_[False, (table[1:] != table[:-1]) | (key[1:] != key[:-1])]
        a, b = np.empty(0, np.int64), np.empty(0, np.int64)
        for x, y in _links(np.cumsum(new), rows["print"].to_numpy().view(np.uint64), rows["id"].to_numpy(), radius):
            a, b = spanning_links(np.r_[a, x], np.r_[b, y])
        return pd.DataFrame({"a": a, "b": b})

    held: list[pd.DataFrame] = []
    for rows in batches:
        if not len(rows):
            continue
        last = (rows["table"] == rows["table"].iloc[-1]) & (rows["key"] == rows["key"].iloc[-1])
        begin = int(len(rows) - last.to_numpy().sum())
        same = bool(held) and held[-1]["table"].iloc[0] == rows["table"].iloc[-1] and held[-1]["key"].iloc[0] == rows["key"].iloc[-1]
        if begin or (held and not same):
            yield found(pd.concat([*held, rows.iloc[:begin]]))
            held = []
        held.append(rows.iloc[begin:])
    if held:
        yield found(pd.concat(held))


def similar_documents(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Group near-duplicate documents: (doc_id, fingerprint, component_id), a row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``radius`` bits. Equal fingerprints are
    handled once, so a group of copies costs one row in the search. Null, empty
    and blank texts have fingerprint zero and link like any other. Repeated rows
    get equal results; rows without a doc_id are ignored; other columns are
    not read.
    """

    @F.pandas_udf("bigint")
    def shingled(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words) for text in texts], dtype="int64")

    prints = saved(with_small_batches(docs).where("doc_id is not null").select("doc_id", shingled(F.col("text")).alias("print")), "fingerprints")
    nodes = saved(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    masks = covering_masks(list(range(BITS)), radius)
    buckets = (
        nodes.select("id", "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("table", "key"))
        .repartition("table", "key")
        .sortWithinPartitions("table", "key")
    )
    links = buckets.mapInPandas(partial(_link_buckets, radius=radius), "a bigint, b bigint")
    groups = nodes.join(connected_components(links), F.col("id") == F.col("node"), "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group, once."""
    first = similar_documents(docs, words, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
