"""Approximate nearest neighbours by multiprobe p-stable hashing.

Random projections cut the space into buckets. For each query the buckets are
visited in the order of the estimated chance that a neighbour fell into them,
until the chances add up to the recall asked for; what the tables return
together is ranked by the exact inner product. A query that meets fewer rows than
it wants visits all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loancast.llm.scratch import saved
from loancast.llm.vectors import DATA_ROWS, comparable, meet, stacked

TABLES = 4
BUCKET_ROWS = 48
# Queries whose true neighbours are looked up to learn how near neighbours are.
CALIBRATION_QUERIES = 64
# Queries whose buckets one task looks up.
PROBED_TOGETHER = 200
# Queries a task ranks at a time.
QUERIES = 64
_erf = np.vectorize(erf, otypes=[float])


@dataclass
class Hashing:
    """Projections of every table: vectors are first brought to the length of the longest.

    An added component makes up the missing length, so that the largest inner
    product is the nearest vector. ``similarity`` is the cosine, after that, of
    a query and its last wanted neighbour.
    """

    projections: np.ndarray
    offsets: np.ndarray
    longest: float
    similarity: float
    recall: float
    shards: int

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("tkd,nd->tnk", self.projections, vectors)

    def _names(self, table: int, cells: np.ndarray) -> np.ndarray:
        """A number for each bucket (a row of ``cells``)."""
        name = np.full(len(cells), table + 1, np.uint64)
        for column in cells.T:
            name = (name ^ (column.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
            name ^= name >> np.uint64(29)
        return (name >> np.uint64(1)).astype(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in every table."""
        missing = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        places = self._projected(np.c_[vectors, missing] / self.longest)
        return np.stack([self._names(t, np.floor(p + self.offsets[t])) for t, p in enumerate(places)], 1)

    def probes(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Per table, the buckets to visit for a query, likeliest first."""
        unit = np.r_[query, 0] / np.linalg.norm(query)
        wanted = 1 - (1 - self.recall) ** (1 / len(self.projections))
        spread = sqrt(1 - self.similarity**2)
        for t, places in enumerate(self._projected(unit[None])[:, 0]):
            cells, chance = np.zeros((1, 0)), np.ones(1)
            for place, offset in zip(places, self.offsets[t]):
                centre = self.similarity * place + offset
                near = np.arange(np.floor(centre - 3 * spread), np.floor(centre + 3 * spread) + 1)
                edges = _erf((np.r_[near, near[-1] + 1] - centre) / spread / sqrt(2)) / 2
                chance = np.outer(chance, np.diff(edges)).ravel()
                cells = np.c_[np.repeat(cells, len(near), 0), np.tile(near, len(cells))]
                # Buckets too unlikely to be reached are dropped on the way.
                order = np.argsort(-chance, kind="stable")
                order = order[: np.searchsorted(np.cumsum(chance[order]), 1 - (1 - wanted) / 8) + 1]
                chance, cells = chance[order], cells[order]
            yield self._names(t, cells[: np.searchsorted(np.cumsum(chance), wanted) + 1])


def _best(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest inner products, ties to the smaller id, each summed alike wherever its row stands."""
    if len(ids) > k:
        rough = vectors @ query
        last = np.partition(rough, -k)[-k]
        near = rough >= last - 1e-9 * (1 + abs(last))
        ids, vectors = ids[near], vectors[near]
    exact = (vectors * query).sum(1)
    order = np.lexsort((ids, -exact))[:k]
    return ids[order], exact[order]


def _similarity(rows: DataFrame, queries: DataFrame, longest: float, k: int) -> float:
    """A low estimate of the cosine between a query and its k-th neighbour, from a few queries' true neighbours."""
    some = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toPandas()
    known, ids = stacked(some["vector"]), some["id"].to_numpy()

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own, vectors = batch["id"].to_numpy(), stacked(batch["vector"])
            for i, query in zip(ids, known):
                _, score = _best(own[own != i], vectors[own != i], query, k)
                yield pd.DataFrame({"query": i, "score": score / np.linalg.norm(query) / longest})

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    top = rows.mapInPandas(nearest, "query bigint, score double").withColumn("place", place).where(F.col("place") <= k)
    low = top.groupBy("query").agg(F.min("score").alias("last")).agg(F.percentile("last", 0.1)).first()[0]
    return min(max(low or 0.0, 0.0), 0.99)


def nearest_neighbours(table: DataFrame, every: int = 20, k: int = 20, recall: float = 0.97, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows of every row whose vec_id is divisible by ``every``.

    Returns (query_id, rank, vec_id, score): score is the inner product in
    double precision, the largest first, ties to the smaller vec_id; a query is
    not its own neighbour. Null, zero and partly null or infinite vectors take
    no part. Rows of a repeated vec_id count as one. ``recall`` is the share of
    true neighbours aimed at.
    """
    rows = saved(comparable(table).dropDuplicates(["id"]), "vectors")
    queries = rows.where(F.col("id") % every == 0)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    n, longest, length = rows.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not n:
        return table.sparkSession.createDataFrame([], schema)
    longest *= 1 + 1e-12
    cuts = max(1, round(log(max(n / BUCKET_ROWS, 2)) / log(4)))
    random = np.random.default_rng(seed)
    hashing = Hashing(random.standard_normal((TABLES, cuts, length + 1)), random.random((TABLES, cuts)), longest, _similarity(rows, queries, longest, k), recall, -(-n // DATA_ROWS))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                buckets = hashing.buckets(stacked(batch["vector"]))
                for t, bucket in enumerate(buckets.T):
                    yield batch.assign(bucket=bucket, shard=t * hashing.shards + bucket % hashing.shards)

    def probing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, query in zip(batch["id"], batch["vector"]):
                for t, buckets in enumerate(hashing.probes(query)):
                    shard = buckets % hashing.shards
                    own = np.unique(shard)
                    yield pd.DataFrame({"id": i, "vector": [query] * len(own), "buckets": [buckets[shard == s] for s in own], "shard": t * hashing.shards + own})

    def ranked(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        ids, vectors, found = data["id"].to_numpy(), stacked(data["vector"]), []
        buckets, of = np.unique(data["bucket"].to_numpy(), return_inverse=True)
        for at in range(0, len(asked) if len(data) else 0, QUERIES):
            some = asked.iloc[at : at + QUERIES]
            visited = np.stack([np.full(len(buckets), True) if wanted is None else np.isin(buckets, wanted) for wanted in some["buckets"]])
            rough = stacked(some["vector"]) @ vectors.T
            rough[~visited[:, of] | (some["id"].to_numpy()[:, None] == ids)] = -np.inf
            last = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
            for i, query, row, least in zip(some["id"], some["vector"], rough, last):
                near = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf) if np.isfinite(least) else row > -np.inf)
                best, score = _best(ids[near], vectors[near], query, k)
                found.append(pd.DataFrame({"query_id": i, "vec_id": best, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    data = rows.mapInPandas(placed, "id bigint, vector array<double>, bucket bigint, shard bigint")
    asked = saved(queries.repartition(max(1, n // every // PROBED_TOGETHER), "id").mapInPandas(probing, "id bigint, vector array<double>, buckets array<bigint>, shard bigint"), "probes")
    candidates = "query_id bigint, vec_id bigint, score double"
    found = saved(meet(data, asked, ranked, candidates).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "candidates")
    # Queries that met too few rows visit every bucket of the first table, which together hold all rows.
    enough = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= min(k, n - 1))
    short = saved(queries.join(enough, "id", "left_anti"), "short-queries")
    if n > 1 and not short.isEmpty():
        everywhere = short.select("id", "vector", F.lit(None).cast("array<bigint>").alias("buckets"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(hashing.shards - 1).cast("bigint"))).alias("shard"))
        found = found.join(short, F.col("query_id") == F.col("id"), "left_anti").union(meet(data.where(F.col("shard") < hashing.shards), everywhere, ranked, candidates))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
