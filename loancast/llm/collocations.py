"""Phrases whose words stand together more often than their parts suggest.

Every place of a text starts a suffix: the next few words of its piece. Tasks
count equal suffixes and cut their sorted list at borders that all tasks share,
so that suffixes with the same leading words meet in one place, however often
these words occur. There a multikey three-way quicksort splits them word by
word. The size of a part with equal words is the count of its phrase, and parts
that have become too small are dropped at once.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loancast.llm.scratch import saved, with_small_batches
from loancast.operators.ranking import with_row_number

# Stands for the end of a piece; no word can hold it.
END = b"."
AS_PIECES = bytes(ord(END) if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
# Bytes of text that a task counts at a time, and about how many places are sorted at a time.
CHUNK_BYTES = 1 << 23
RANGE_PLACES = 1 << 20
# Sampled places for each border.
SAMPLES = 32


def tokens(texts: list[bytes]) -> list[bytes]:
    """The words of all texts, with ``END`` after each piece."""
    return (b" . ".join(texts).translate(AS_PIECES) + END).replace(END, b" . ").split()


def by_language(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple[str, list[bytes]]]:
    """Tokens of ``chunk_bytes`` of text at a time, each language for itself."""
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts.setdefault(lang, []).append(text.as_py() or b"")
            size += len(texts[lang][-1])
            if size > chunk_bytes:
                yield from ((lang, tokens(some)) for lang, some in texts.items())
                texts, size = {}, 0
    yield from ((lang, tokens(some)) for lang, some in texts.items())


def sampled(batches: Iterator[pa.RecordBatch], most_words: int, every: int) -> Iterator[pa.RecordBatch]:
    """Number of words of each language, and the suffix of one place in ``every``."""
    for lang, words in by_language(batches, CHUNK_BYTES):
        first = zlib.crc32(b" ".join(words[:1000])) % every
        suffixes = [b" ".join(suffix(words, i, most_words)) for i in range(first, len(words), every) if words[i] != END]
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([len(words) - words.count(END)]), pa.array([suffixes], pa.list_(pa.binary()))], ["lang", "n", "suffixes"])


def suffix(words: list[bytes], at: int, most_words: int) -> list[bytes]:
    some = words[at : at + most_words]
    return some[: some.index(END)] if END in some else some


def counted_suffixes(words: list[bytes], most_words: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The sorted distinct words, the distinct suffixes as places among them, and their counts.

    Suffixes are sorted by their words; a piece's end comes before every word.
    """
    known = [END, *sorted(set(words).difference([END]))]
    code = dict(zip(known, range(len(known))))
    codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
    ended = codes == 0
    columns = [codes]
    for depth in range(1, most_words):
        # Behind the end of its piece a suffix goes on with ends.
        following = np.concatenate([codes[depth:], np.zeros(min(depth, len(codes)), np.int64)])
        ended = ended | (columns[-1] == 0)
        columns.append(np.where(ended, 0, following))
    columns = [column[codes > 0] for column in columns]
    key, top = columns[0], len(known)
    for column in columns[1:]:
        if top * len(known) >= 1 << 63:
            values, key = np.unique(key, return_inverse=True)
            top = len(values)
        key, top = key * len(known) + column, top * len(known)
    _, first, n = np.unique(key, return_index=True, return_counts=True)
    return known, np.stack(columns, axis=1)[first], n


def border_places(borders: list[tuple[bytes, ...]], known: list[bytes], suffixes: np.ndarray) -> list[int]:
    """How many of the sorted ``suffixes`` come before each border."""
    places = []
    for border in borders:
        low, high = 0, len(suffixes)
        for depth, word in enumerate(border):
            code = 0 if word == END else bisect_left(known, word, 1)
            column = suffixes[low:high, depth]
            if code == len(known) or known[code] != word:
                high = low = low + int(np.searchsorted(column, code))
                break
            low, high = low + int(np.searchsorted(column, code)), low + int(np.searchsorted(column, code, "right"))
        places.append(low)
    return places


def routed(batches: Iterator[pa.RecordBatch], borders: dict[str, list[tuple[bytes, ...]]], most_words: int, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Counted suffixes by the range between their language's borders that they belong to."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for lang, words in by_language(batches, chunk_bytes):
        known, suffixes, n = counted_suffixes(words, most_words)
        places = [0, *border_places(borders.get(lang, []), known, suffixes), len(suffixes)]
        rows = [(lang, i, pack(b" ".join(map(known.__getitem__, suffixes[a:b].ravel().tolist()))), pack(n[a:b].tobytes())) for i, (a, b) in enumerate(zip(places, places[1:])) if a < b]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["lang", "range", "suffixes", "n"])


def frequent_prefixes(suffixes: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of pointers to ``suffixes``, all parts of a round at once.

    ``suffixes`` holds a word number per column, 0 after the end; ``n`` is how
    often each occurs. A round compares every part's suffixes with one of them
    at the part's depth. Those with a smaller or greater word are parts of the
    next round at the same depth, those with an equal word one deeper. Yields
    the number of words, a suffix and the count of each equal part, and goes on
    only with parts that occur ``least`` times.
    """
    # In random order the last suffix of a part is a random pivot.
    pointers = np.random.default_rng(0).permutation(len(suffixes))
    part, depth = np.zeros(len(suffixes), np.int64), np.zeros(1, np.int64)
    while len(pointers):
        words = suffixes[pointers, depth[part]]
        pivot = np.empty(len(depth), words.dtype)
        pivot[part] = words
        pivots = pivot[part]
        side = part * 3 + (words >= pivots) + (words > pivots)
        sizes = np.bincount(side, n[pointers], len(depth) * 3).astype(np.int64)
        example = np.empty(len(sizes), np.int64)
        example[side] = pointers
        frequent = sizes >= least
        equal = np.zeros(len(sizes), bool)
        equal[1::3] = frequent[1::3] & (pivot > 0)
        depths = np.repeat(depth, 3)
        depths[1::3] += 1
        for words_in in np.unique(depths[equal]):
            chosen = np.flatnonzero(equal & (depths == words_in))
            yield int(words_in), example[chosen], sizes[chosen]
        frequent[1::3] = equal[1::3] & (depths[1::3] < suffixes.shape[1])
        goes_on = frequent[side]
        pointers, part = pointers[goes_on], (np.cumsum(frequent) - 1)[side[goes_on]]
        depth = depths[frequent]


def range_counts(rows: pa.Table, borders: dict[str, list[tuple[bytes, ...]]], most_words: int, least: int) -> pa.Table:
    """Phrases of one range of one language with their counts.

    A phrase that a border starts with may also occur beyond it, so its share is kept however small.
    """
    lang, place = rows.column("lang")[0].as_py(), rows.column("range")[0].as_py()
    edges = borders.get(lang, [])[max(0, place - 1) : place + 1]
    unpack = zstandard.ZstdDecompressor().decompress
    words = list(chain.from_iterable(unpack(blob.as_py()).split(b" ") for blob in rows.column("suffixes")))
    n = np.frombuffer(b"".join(unpack(blob.as_py()) for blob in rows.column("n")), np.int64)
    known = [END, *set(words).difference([END])]
    code = dict(zip(known, range(len(known))))
    suffixes = np.fromiter(map(code.__getitem__, words), np.int32, len(words)).reshape(-1, most_words)
    del words
    shared = {edge[:length] for edge in edges for length in range(1, most_words + 1) if END not in edge[:length]}
    counts = {}
    for phrase in shared:
        counts[phrase] = int(n[np.logical_and.reduce([suffixes[:, i] == code.get(word, -1) for i, word in enumerate(phrase)])].sum())
    for length, examples, sizes in frequent_prefixes(suffixes, n, least):
        for example, size in zip(suffixes[examples, :length].tolist(), sizes.tolist()):
            counts[tuple(map(known.__getitem__, example))] = size
    phrases = pa.array(map(b" ".join, counts), pa.binary())
    return pa.table([pa.array([lang] * len(counts), pa.string()), phrases, pa.array(counts.values(), pa.int64())], ["lang", "phrase", "count"])


def phrase_counts(docs: DataFrame, most_words: int, least: int, range_places: int = RANGE_PLACES, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Words of each ``lang``, and every phrase of up to ``most_words`` words that occurs ``least`` times in one.

    The driver sees one border for about ``range_places`` places of text.
    """
    texts = with_small_batches(docs).select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    sample = saved(texts.mapInArrow(lambda batches: sampled(batches, most_words, max(1, range_places // SAMPLES)), "lang string, n bigint, suffixes array<binary>"), "suffix-sample")
    totals = sample.groupBy("lang").agg(F.sum("n").alias("n"))
    placed = with_row_number(sample.select("lang", F.explode("suffixes").alias("suffix")), F.col("lang"), F.col("suffix"))
    borders: dict[str, list[tuple[bytes, ...]]] = {}
    for lang, border, _ in placed.where(F.col("row_number") % SAMPLES == 0).collect():
        borders.setdefault(lang, []).append(tuple(bytes(border).split(b" ")))
    borders = {lang: sorted({border + (END,) * (most_words - len(border)) for border in some}) for lang, some in borders.items()}
    parts = texts.mapInArrow(lambda batches: routed(batches, borders, most_words, chunk_bytes), "lang string, range bigint, suffixes binary, n binary")
    counted = parts.groupBy("lang", "range").applyInArrow(lambda rows: range_counts(rows, borders, most_words, least), "lang string, phrase binary, count bigint")
    counts = counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return totals, saved(counts, "phrase-counts")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, most: int = 2000, held_percent: int = 50, **sizes: int) -> DataFrame:
    """The ``most`` strongest collocations of each language of ``docs`` (lang, text), ranked from 1.

    Words are runs of anything but spaces and tabs, with A-Z in lower case;
    phrases don't run over ``.,;:!?`` or line ends. A null text has no words, a
    null lang is ``und``. A phrase of two to ``most_words`` words that occurs at
    least ``least`` times (a) is cut in two wherever possible. The score of a
    cut is a million times a * a / (l * r), rounded down, with the counts l and
    r of its parts; the lowest counts, of equal ones the first. A phrase is left
    out if a longer one holds it in ``held_percent`` of its places or more. Ties
    in score go to the more frequent phrase, then to the first by its bytes.
    ``sizes`` go to ``phrase_counts``.
    """
    totals, counts = phrase_counts(docs, most_words, least, **sizes)
    words = F.split("phrase", " ")
    found = counts.withColumns({"words": words, "size": F.size(words)}).where("size > 1")
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = found.select("lang", "phrase", F.col("count").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")
    )
    firsts, rests = counts.toDF("lang", "first", "l"), counts.toDF("lang", "rest", "r")
    whole = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")}
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).select("lang", "phrase", "k", "a", "l", "r", F.call_function("div", whole["a"] * whole["a"] * 1_000_000, whole["l"] * whole["r"]).alias("score"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Every phrase of two or more words that a longer one holds.
    inner = found.where("size > 2").select("lang", "count", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "count", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    held = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    kept = weakest.join(held, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * held_percent)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
