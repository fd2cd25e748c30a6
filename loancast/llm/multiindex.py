"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has a codebook of its own; a vector lies in the cell of
the grid that its two nearest codewords name. For every vector the cells are
visited from the nearest on, by the sum of both halves' distances, until a
duplicate at the very threshold would have been met with the recall asked for.
What lies there is verified by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.llm.components import connected_components, spanning_links
from loancast.llm.scratch import saved
from loancast.llm.vectors import DATA_ROWS, comparable, meet, stacked

CELL_ROWS = 32
# Vectors that the codebooks and the stopping distance are fitted on.
SAMPLE_ROWS = 20_000
MAX_WORDS = 1024
LINKS = 1 << 20


@dataclass
class Grid:
    """Codebooks of both halves, and how much farther than the nearest cell to go."""

    words: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half to its codewords."""
        half = self.words[0].shape[1]
        return tuple(np.maximum((x**2).sum(1)[:, None] - 2 * x @ w.T + (w**2).sum(1), 0) for x, w in zip((vectors[:, :half], vectors[:, half:]), self.words))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(1) * len(self.words[1]) + second.argmin(1)

    def visited(self, vectors: np.ndarray) -> np.ndarray:
        """Which cells (columns) each vector visits: all within reach of its nearest, so nearest cells come first."""
        first, second = self.distances(vectors)
        limit = first.min(1) + second.min(1) + self.reach
        return (first[:, :, None] + second[:, None, :] <= limit[:, None, None]).reshape(len(vectors), -1)

    def visits(self, vectors: np.ndarray, rows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each of the ``rows`` of ``vectors`` visits the cell beside it in ``cells``."""
        first, second = self.distances(vectors)
        i, j = np.divmod(cells, len(self.words[1]))
        return first[rows, i] + second[rows, j] <= (first.min(1) + second.min(1) + self.reach)[rows]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_grid(rows: DataFrame, n: int, threshold: float, recall: float, seed: int = 0) -> Grid:
    """Codebooks for ``n`` unit vectors, and the reach that meets ``recall`` of pairs at the threshold."""
    sample = saved(rows.where(F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53) < SAMPLE_ROWS / n).select("id", "vector").repartition(2), "vector-sample")
    length = len(rows.first()["vector"])
    half, k = (length + 1) // 2, min(MAX_WORDS, max(1, ceil(sqrt(n / CELL_ROWS))))
    words = []
    for start, size in ((1, half), (half + 1, length - half)):
        part = sample.select(array_to_vector(F.slice("vector", start, size)).alias("features"))
        few = sample.limit(k + 1).count() <= k or size == 0
        words.append(np.zeros((1, size)) if few else np.array(KMeans(k=k, seed=seed, maxIter=8, initMode="random").fit(part).clusterCenters()) if k > 1 else np.zeros((1, size)))
    grid = Grid(tuple(words))
    known = stacked(sample.orderBy(F.xxhash64("id")).limit(2000).toPandas()["vector"])
    if len(known):
        aside = np.random.default_rng(seed).standard_normal(known.shape)
        aside -= (aside * known).sum(1, keepdims=True) * known
        other = threshold * known + sqrt(1 - threshold**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        first, second = grid.distances(known)
        i, j = np.divmod(grid.cells(other), len(words[1]))
        row = np.arange(len(known))
        grid.reach = float(np.quantile(first[row, i] + second[row, j] - first.min(1) - second.min(1), recall)) + 1e-9
    return grid


def similar_vectors(table: DataFrame, threshold: float = 0.9, recall: float = 0.99) -> DataFrame:
    """Group near-duplicate vectors: (vec_id, n_links, component_id, kept), a row per row of ``table``.

    Vectors link if their cosine, in double precision, is at least
    ``threshold``; ``n_links`` counts a vector's links, ``component_id`` is the
    smallest vec_id reachable over links, and ``kept`` marks that one. Equal
    vectors are compared once, for all of them. Null, zero and partly null or
    infinite vectors, and those of another length than most, link with nothing.
    """
    rows = comparable(table)
    classes = rows.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members = saved(rows.join(classes, "vector").select("id", "first", "copies", F.when(F.col("id") == F.col("first"), F.col("vector")).alias("vector")), "vector-classes")

    def unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(vector=list(_unit(stacked(batch["vector"]))))

    schema = "id bigint, copies bigint, vector array<double>"
    units = saved(members.where("vector is not null").select("id", "copies", "vector").dropDuplicates(["id"]).mapInPandas(unit, schema), "unit-vectors")
    everyone = table.select(F.col("vec_id").cast("bigint").alias("vec_id"))
    n = units.count()
    if not n:
        return everyone.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    grid = fit_grid(units, n, threshold, recall)
    shards = -(-n // DATA_ROWS)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cell = grid.cells(stacked(batch["vector"]))
                yield batch.assign(cell=cell, shard=cell % shards)

    def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at : at + 256]
                row, cell = np.nonzero(grid.visited(stacked(some["vector"])))
                row, shard = np.unique(np.c_[row, cell % shards], axis=0).T
                yield some.iloc[row].assign(shard=shard)

    def linked(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """Per vector its number of links here, and the fewest links that connect what is linked."""
        data = data.sort_values("cell", kind="stable")
        ids, vectors, copies = data["id"].to_numpy(), stacked(data["vector"]), data["copies"].to_numpy()
        cells, start = np.unique(data["cell"].to_numpy(), return_index=True)
        end = np.r_[start[1:], len(data)]
        a = b = np.empty(0, np.int64)
        counts, returned = np.zeros(len(asked), np.int64), np.zeros(len(data), np.int64)
        own, queries = asked["id"].to_numpy(), stacked(asked["vector"])
        visits = np.concatenate([grid.visited(queries[at : at + 256])[:, cells] for at in range(0, len(queries), 256)]) if len(queries) and len(data) else np.zeros((0, 0), bool)
        weight = asked["copies"].to_numpy()
        home = np.concatenate([grid.cells(queries[at : at + 256]) for at in range(0, len(queries), 256)]) if visits.size else np.empty(0, np.int64)
        for c in range(visits.shape[1]):
            who = np.flatnonzero(visits[:, c])
            for at in range(start[c], end[c], 1024):
                till = min(at + 1024, end[c])
                near = queries[who] @ vectors[at:till].T >= threshold
                counts[who] += near @ copies[at:till]
                x, y = np.nonzero(near)
                # Vectors that do not visit the cell of the one that found them learn of the link here.
                away = home[who[x]] != cells[c]
                i, j = who[x[away]], y[away]
                for k in range(0, len(i), 1024):
                    met, by = np.unique(j[k : k + 1024], return_inverse=True)
                    unseen = ~grid.visits(vectors[at + met], by, home[i[k : k + 1024]])
                    np.add.at(returned, at + j[k : k + 1024][unseen], weight[i[k : k + 1024][unseen]])
                x, y = own[who[x]], ids[at:till][y]
                a, b = np.r_[a, x[x != y]], np.r_[b, y[x != y]]
                if len(a) > LINKS:
                    a, b = spanning_links(a, b)
        a, b = spanning_links(a, b)
        told = np.flatnonzero(returned)
        return pd.DataFrame({"a": np.r_[own, ids[told], a], "b": np.r_[own, ids[told], b], "links": np.r_[counts, returned[told], np.zeros(len(a), np.int64)]})

    data = units.mapInPandas(placed, f"{schema}, cell bigint, shard bigint")
    asked = units.mapInPandas(visiting, f"{schema}, shard bigint")
    links = saved(meet(data, asked, linked, "a bigint, b bigint, links bigint").where("a <> b or links > 0"), "vector-links")
    groups = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    found = (
        members.select("id", "first", "copies")
        .distinct()
        .join(counts, "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("id", (F.greatest("links", "copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return everyone.join(found, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
