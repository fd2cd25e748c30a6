"""Mixing text sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loancast.llm.scratch import saved
from loancast.operators.ranking import with_row_number

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn, repeating
    them, and share ``share`` times all words by weight. No source gets more
    than ``most`` times its size; what is cut off is shared again by weight
    among the rest until none is above.
    """
    ranked = with_row_number(sizes, F.col("source").asc_nulls_last())
    turn = (F.col("row_number") - 1) % len(weights) + 1
    ranked = ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    left = min(share, most) * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    unit, full = 0.0, -1
    while True:
        above = limit <= F.col("weight") * F.lit(unit)
        cut, rest, n = ranked.agg(
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)),
            F.sum(F.when(~above, F.col("weight"))),
            F.count(F.when(above, True)),
        ).first()
        if n == full or not rest:
            break
        full, unit = n, max(unit, (left - cut) / rest)
    return ranked.select("source", "source_size", F.when(above, limit).otherwise(F.col("weight") * F.lit(unit)).alias("target"))


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies, taken).

    A source's rate is its target over its size. Each document is taken
    floor(rate) times, plus once more with the fraction as probability, drawn
    from a hash of its id, so reruns and retried tasks agree. Repeated rows are
    drawn alike; a null text has no words and counts like an empty one; a null
    source is a source of its own; a source without words has target 0 and its
    documents are taken once, as they cost nothing.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    rates = _rates(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    return (
        sized.alias("d")
        .join(rates.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "d.source", "size", "source_size", "target", _copies("doc_id", "rate", seed).alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def _rates(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source_targets`` with how often each source's documents are taken, saved: joins then know its size."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.nullif("source_size", F.lit(0))).otherwise(F.lit(1.0))
    return saved(source_targets(sizes, weights, share, most).withColumn("rate", rate), "mix-rates")


def _copies(doc_id: str, rate: str, seed: int) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / F.lit(float(1 << 53))
    return F.floor(rate) + (draw < F.col(rate) - F.floor(rate)).cast("bigint")


def mixed(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it; see ``mixing_plan``.

    Documents meet only the rates of their sources, so their texts stay where they are.
    """
    rates = _rates(docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size")), weights, share, most)
    whole = docs.select(F.struct("*").alias("doc"))
    taken = whole.join(rates, F.col("doc.source").eqNullSafe(F.col("source"))).select("doc", _copies("doc.doc_id", "rate", seed).cast("int").alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
