"""Connected components of a link table, each named by its smallest node."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loancast.llm.scratch import saved


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links ``a[i]``-``b[i]`` connect.

    Returns each node that is not the smallest of its component, with that
    smallest node. A task uses it to send on one link per row instead of every
    pair it found.
    """
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    rest = label != np.arange(len(nodes))
    return nodes[rest], nodes[label[rest]]


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """(a, b, low) of links a-b: ``low`` is the smallest of a and all its neighbours."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not its component's smallest.

    Alternates two steps that only ever hang nodes on smaller ones: first each
    node's larger neighbours move to its smallest neighbour, then its smaller
    ones do. The table never grows beyond the links given, no node's neighbours
    are gathered in memory, and the number of passes grows with the logarithm
    of the longest chain. Self-links and repeated links are harmless.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _smallest_neighbour(larger)
        links = saved(
            near.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
            .select("l.a", "l.b")
            .where("a <> b")
            .distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
